SELECT grouping(source_system, ad_type, event_day)::INTEGER AS rolled_up, source_system, ad_type,
       event_day, count(*) AS row_count, count(DISTINCT site_tag) AS distinct_tags,
       sum(impressions)::BIGINT AS impressions, sum(click_count)::BIGINT AS click_count,
       sum(revenue) AS revenue
FROM (SELECT *, event_time::DATE AS event_day FROM ad_history)
GROUP BY CUBE (source_system, ad_type, event_day)
HAVING count(*) > 0
