SELECT last_updated_time::DATE AS load_day, source_system, site_tag,
       if(load_day < DATE '2024-02-08' - 14, 'summary', 'raw') AS held_in,
       count(*) AS row_count, sum(impressions)::BIGINT AS impressions,
       sum(click_count)::BIGINT AS click_count, sum(revenue) AS revenue
FROM ad_history
GROUP BY load_day, source_system, site_tag
