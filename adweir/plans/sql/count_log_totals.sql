SELECT site_tag, date_trunc('hour', last_updated_timestamp) AS hour_start, count(*) AS firings,
       sum(tag_count)::BIGINT AS tag_count,
       (sum(sum(tag_count)) OVER (PARTITION BY site_tag ORDER BY hour_start))::BIGINT AS running_total
FROM tag_count_log
GROUP BY site_tag, hour_start
