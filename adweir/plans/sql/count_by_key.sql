SELECT site_tag AS SiteTag, count(*) AS TagCount, TIMESTAMP '2024-02-01' AS LastUpdatedTimestamp
FROM ad_history
WHERE site_tag IS NOT NULL
GROUP BY site_tag
