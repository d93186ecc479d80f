WITH classes AS (
    SELECT source_system, count(DISTINCT salesperson_id) AS k, count(*) AS n
    FROM ad_history
    WHERE salesperson_id <> ''
    GROUP BY source_system, site_tag, ad_type, report_date
)
SELECT source_system, k, count(*) AS class_count, sum(n)::BIGINT AS row_count,
       sum(sum(n)) OVER (PARTITION BY source_system ORDER BY k)
           / sum(sum(n)) OVER (PARTITION BY source_system) AS share_at_most_k
FROM classes
GROUP BY source_system, k
