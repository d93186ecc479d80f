WITH texts AS (
    SELECT source_system, column_name, cell
    FROM ad_history UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (site_tag, ad_type, products, salesperson, salesperson_id, report_date)
    )
), numbers AS (
    SELECT source_system, column_name, cell
    FROM ad_history UNPIVOT INCLUDE NULLS (cell FOR column_name IN (impressions, click_count, revenue))
)
SELECT source_system, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, count(*) FILTER (cell = '') AS empty_count,
       max(length(cell)) AS max_length, NULL::BIGINT AS negative_count
FROM texts
GROUP BY source_system, column_name
UNION ALL
SELECT source_system, column_name, count(*), count(*) - count(cell),
       count(DISTINCT cell), NULL, NULL, count(*) FILTER (cell < 0)
FROM numbers
GROUP BY source_system, column_name
