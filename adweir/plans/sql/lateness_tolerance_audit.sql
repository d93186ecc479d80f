WITH deliveries AS (
    SELECT time_bucket(INTERVAL 30 SECOND, publish_time) + INTERVAL 30 SECOND AS window_end,
           max(publish_time) OVER (
               ORDER BY delivered_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) AS watermark
    FROM bus_messages
)
SELECT tolerance_seconds, count(window_end) AS dropped, count(DISTINCT window_end) AS windows_hit,
       count(window_end) / (SELECT greatest(count(*), 1) FROM deliveries) AS dropped_share
FROM (VALUES (0), (5), (30), (120), (600), (3600)) tolerances(tolerance_seconds)
LEFT JOIN deliveries ON window_end + to_seconds(tolerance_seconds) <= watermark
GROUP BY tolerance_seconds
