WITH split AS (
    SELECT list_distinct([nullif(trim(piece, ' '), '') FOR piece IN string_split(products, '|')]) AS pieces,
           coalesce(revenue, 0)::DOUBLE AS revenue
    FROM ad_history
), shares AS (
    SELECT unnest(if(len(pieces) > 0, pieces, [NULL])) AS product, greatest(len(pieces), 1) AS n, revenue
    FROM split
)
SELECT product, count(*) AS row_count, count(*) FILTER (n > 1) AS bundled_rows,
       sum(revenue / n) AS revenue_share
FROM shares
GROUP BY product
