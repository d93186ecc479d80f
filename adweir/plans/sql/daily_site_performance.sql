WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d') THEN try_strptime(report_date, '%Y-%m-%d')
                   WHEN regexp_full_match(report_date, '\d\d/\d\d/\d{4}') THEN try_strptime(report_date, '%m/%d/%Y')
                   WHEN regexp_full_match(report_date, '\d{8}') THEN try_strptime(report_date, '%Y%m%d')
              END::DATE AS parsed
    FROM ad_history
), summed AS (
    SELECT site_tag, if(year(parsed) > 0, parsed, NULL) AS report_day, count(*) AS row_count,
           sum(impressions)::BIGINT AS impressions, sum(click_count)::BIGINT AS click_count,
           sum(revenue) AS revenue
    FROM dated
    GROUP BY ALL
)
SELECT *, if(impressions > 0, click_count / impressions, NULL) AS click_rate,
       if(impressions > 0, 1000 * revenue::DOUBLE / impressions, NULL) AS revenue_per_thousand
FROM summed
