WITH compared AS (
    SELECT coalesce(a.row_id, b.row_id) AS row_id,
           CASE WHEN a.row_id IS NULL THEN 'inserted' WHEN b.row_id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_kind,
           concat_ws(',',
               if(a.site_tag IS DISTINCT FROM b.site_tag, 'site_tag', NULL),
               if(a.ad_type IS DISTINCT FROM b.ad_type, 'ad_type', NULL),
               if(a.products IS DISTINCT FROM b.products, 'products', NULL),
               if(a.impressions IS DISTINCT FROM b.impressions, 'impressions', NULL),
               if(a.revenue IS DISTINCT FROM b.revenue, 'revenue', NULL),
               if(a.salesperson IS DISTINCT FROM b.salesperson, 'salesperson', NULL),
               if(a.salesperson_id IS DISTINCT FROM b.salesperson_id, 'salesperson_id', NULL),
               if(a.click_count IS DISTINCT FROM b.click_count, 'click_count', NULL),
               if(a.report_date IS DISTINCT FROM b.report_date, 'report_date', NULL),
               if(a.remarks IS DISTINCT FROM b.remarks, 'remarks', NULL)) AS differing,
           coalesce(b.impressions, 0) - coalesce(a.impressions, 0) AS impressions_delta,
           coalesce(b.revenue, 0)::DECIMAL(38, 9) - coalesce(a.revenue, 0) AS revenue_delta
    FROM partner_rows_prior a FULL JOIN partner_rows b ON a.row_id = b.row_id
)
SELECT row_id, change_kind, if(change_kind = 'updated', differing, NULL) AS changed_columns,
       impressions_delta, revenue_delta
FROM compared
WHERE change_kind <> 'updated' OR differing <> ''
