WITH spellings AS (
    SELECT site_tag, lower(trim(site_tag, ' ')) AS folded_tag, count(*) AS row_count
    FROM ad_history
    GROUP BY site_tag
)
SELECT site_tag, folded_tag,
       first_value(site_tag) OVER (PARTITION BY folded_tag ORDER BY row_count DESC, site_tag) AS usual_tag,
       row_count, (sum(row_count) OVER (PARTITION BY folded_tag))::BIGINT AS folded_count
FROM spellings
WHERE folded_tag <> ''
QUALIFY count(*) OVER (PARTITION BY folded_tag) > 1
