WITH fresh AS (
    SELECT feed, landing_hour,
           record ->> (CASE feed WHEN 'station_status' THEN 'station_id' ELSE 'alert_id' END) AS id
    FROM {{feed_records}}
    WHERE feed IN ('station_status', 'system_alerts') AND NOT hour_failed
      AND landing_hour >= TIMESTAMP '2026-02-08' AND landing_hour < TIMESTAMP '2026-02-28'
), stored AS (
    SELECT 'station_status' AS feed, landing_hour, station_id AS id FROM {{typed_station_readings}}
    UNION ALL
    SELECT 'system_alerts', strptime(year || month || day || hour, '%Y%m%d%H'), alert_id
    FROM system_alerts
)
SELECT feed, landing_hour, count(*) AS records, count(DISTINCT id) AS distinct_ids
FROM (SELECT * FROM fresh UNION ALL SELECT * FROM stored ANTI JOIN fresh USING (feed, landing_hour))
GROUP BY ALL
