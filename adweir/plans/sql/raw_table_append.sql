WITH stored AS (
    SELECT source_system, last_updated_time, impressions, revenue FROM ad_history
    UNION ALL
    SELECT 'CloudSQL-DistrictM', TIMESTAMP '2024-02-01', impressions, revenue FROM partner_rows
)
SELECT source_system, last_updated_time::DATE AS load_day, count(*) AS row_count,
       sum(impressions)::BIGINT AS impressions, sum(revenue) AS revenue
FROM stored
GROUP BY ALL
