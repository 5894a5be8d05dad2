WITH landed AS (
    SELECT strptime(year || month || day || hour, '%Y%m%d%H') AS landing_hour, dt
    FROM {{weather_records}}
    WHERE NOT hour_failed
), stored AS (
    SELECT ingest_date, strptime(year || month || day || hour, '%Y%m%d%H') AS landing_hour, dt
    FROM weather_obs
    UNION ALL
    SELECT DATE '2026-02-28', * FROM landed
    WHERE landing_hour >= TIMESTAMP '2026-02-08' AND landing_hour < TIMESTAMP '2026-02-28'
    UNION ALL
    SELECT DATE '2026-03-04', * FROM landed WHERE landing_hour >= TIMESTAMP '2026-02-27 23:00:00'
)
SELECT ingest_date, landing_hour, count(*) AS records, count(DISTINCT dt) AS readings,
       max(dt) AS latest_dt
FROM stored
GROUP BY ALL
