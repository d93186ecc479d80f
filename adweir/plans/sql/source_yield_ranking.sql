WITH summed AS (
    SELECT site_tag, source_system, sum(impressions)::BIGINT AS impressions, sum(revenue) AS revenue,
           replace(sum(revenue)::VARCHAR, '.', '')::HUGEINT AS billionths
    FROM ad_history
    WHERE site_tag IS NOT NULL AND source_system IS NOT NULL AND revenue IS NOT NULL AND impressions > 0
    GROUP BY site_tag, source_system
), rated AS (
    SELECT * EXCLUDE billionths,
           (sign(billionths) * ((abs(billionths) + 50::HUGEINT * impressions) // (100::HUGEINT * impressions)))
               ::DECIMAL(34, 0) * 0.0001 AS revenue_per_thousand
    FROM summed
)
SELECT *,
       (row_number() OVER (PARTITION BY site_tag ORDER BY revenue_per_thousand DESC, source_system))::INTEGER AS place,
       impressions / sum(impressions) OVER (PARTITION BY site_tag) AS impression_share
FROM rated
