SELECT feed, landing_hour, count(*) AS records,
       count(DISTINCT record ->> (CASE feed WHEN 'station_status' THEN 'station_id' ELSE 'alert_id' END))
           AS distinct_ids
FROM {{feed_records}}
WHERE feed IN ('station_status', 'system_alerts')
GROUP BY ALL
