WITH seen AS (
    SELECT DISTINCT [entry FOR entry IN attrs IF entry.attr_name = 'producer'][1].attr_value AS producer,
           delivered_at
    FROM bus_messages
)
SELECT producer, delivered_at AS silent_since, delivered_at + INTERVAL 120 SECOND AS alert_at,
       lead(delivered_at) OVER (PARTITION BY producer ORDER BY delivered_at) AS resumed_at
FROM seen
WHERE producer IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(delivered_at) FROM bus_messages)) > alert_at
