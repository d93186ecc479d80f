WITH active AS (
    SELECT DISTINCT source_system, date_trunc('hour', last_updated_time) AS hour_start FROM ad_history
), all_hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM active
), silent AS (
    SELECT source_system, all_hours.hour_start
    FROM (SELECT DISTINCT source_system FROM active WHERE source_system <> ''), all_hours
    EXCEPT
    SELECT * FROM active
), runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY source_system ORDER BY hour_start)) AS run
    FROM silent
)
SELECT source_system, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
       count(*) AS silent_hours, max(hour_start) = (SELECT max(hour_start) FROM active) AS ongoing
FROM runs
GROUP BY source_system, run
HAVING count(*) >= 3
