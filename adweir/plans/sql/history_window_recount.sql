SELECT site_tag AS SiteTag, window_start, window_start + INTERVAL 30 SECOND AS window_end,
       count(*) AS TagCount, TIMESTAMP '2024-02-01' AS LastUpdatedTimestamp
FROM (SELECT site_tag, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start FROM ad_history)
WHERE site_tag IS NOT NULL AND window_start IS NOT NULL
GROUP BY site_tag, window_start
