SELECT insert_id, source_system, site_tag, revenue, last_updated_time, count(*) OVER same_row AS copies
FROM ad_history
WINDOW same_row AS (
    PARTITION BY site_tag, ad_type, products, source_system, impressions, revenue, salesperson,
                 salesperson_id, click_count, report_date, event_time
)
QUALIFY row_number() OVER (same_row ORDER BY last_updated_time, insert_id) = 1
