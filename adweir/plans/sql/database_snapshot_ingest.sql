SELECT site_tag AS SiteTag, ad_type AS "Type", products AS Products,
       TIMESTAMP '2024-02-01' AS LastUpdatedTime, 'CloudSQL-DistrictM' AS SourceSystem,
       impressions AS Impressions, revenue::DECIMAL(38, 9) AS Revenue, salesperson AS Salesperson,
       salesperson_id AS SalespersonId, click_count::BIGINT AS Clicks, report_date AS "Date",
       TIMESTAMP '2024-02-01' AS event_time
FROM partner_rows
