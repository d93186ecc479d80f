WITH RECURSIVE pairs AS (
    SELECT salesperson_id AS id, nullif(salesperson, '') AS seller_name FROM ad_history WHERE salesperson_id <> ''
    UNION
    SELECT salesperson_id, nullif(salesperson, '') FROM partner_rows WHERE salesperson_id <> ''
), reached(id, other) AS (
    SELECT id, id FROM pairs
    UNION
    SELECT reached.id, b.id
    FROM reached JOIN pairs a ON a.id = reached.other JOIN pairs b USING (seller_name)
), members AS (
    SELECT id, min(other) AS cluster_id FROM reached GROUP BY id
), sizes AS (
    SELECT cluster_id, count(DISTINCT id) AS id_count, count(DISTINCT seller_name) AS name_count
    FROM members JOIN pairs USING (id)
    GROUP BY cluster_id
)
SELECT id AS salesperson_id, cluster_id, id_count, name_count
FROM members JOIN sizes USING (cluster_id)
