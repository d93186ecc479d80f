WITH counted AS (
    SELECT site_tag, event_time::DATE AS event_day, count(*) AS n
    FROM ad_history
    WHERE site_tag IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), all_days AS (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS event_day
    FROM counted
), dense AS (
    SELECT site_tag, event_day, coalesce(n, 0) AS tag_count,
           (sum(coalesce(n, 0)) OVER prior_week)::BIGINT AS prior_week_count
    FROM (SELECT * FROM (SELECT DISTINCT site_tag FROM counted), all_days)
    LEFT JOIN counted USING (site_tag, event_day)
    WINDOW prior_week AS (PARTITION BY site_tag ORDER BY event_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN tag_count >= 5 AND 7 * tag_count > 3 * prior_week_count THEN 'spike'
               WHEN prior_week_count >= 35 AND 21 * tag_count < prior_week_count THEN 'drop' END AS anomaly
FROM dense
WHERE anomaly IS NOT NULL AND event_day >= (SELECT min(event_day) + 7 FROM counted)
