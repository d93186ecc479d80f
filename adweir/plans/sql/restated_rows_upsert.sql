SELECT insert_id, source_system, site_tag, impressions, click_count, revenue, last_updated_time,
       min(last_updated_time) OVER report_line AS first_loaded
FROM ad_history
WINDOW report_line AS (
    PARTITION BY source_system, site_tag, ad_type, products, salesperson_id, report_date, event_time
)
QUALIFY row_number() OVER (report_line ORDER BY last_updated_time DESC, insert_id DESC) = 1
