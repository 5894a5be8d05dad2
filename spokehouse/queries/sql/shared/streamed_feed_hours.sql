-- The records of the valid fast polls per hour; an hour closes ten minutes after its end.
SELECT feed, landing_hour,
       landing_hour + INTERVAL 70 MINUTE <= (
           SELECT max(fetched) FROM {{feed_documents}}
           WHERE feed IN ('station_status', 'system_alerts')
       ) AS closed,
       count(*) AS records,
       count(DISTINCT record ->> (CASE feed WHEN 'station_status' THEN 'station_id' ELSE 'alert_id' END))
           AS distinct_ids
FROM {{feed_records}}
WHERE feed IN ('station_status', 'system_alerts')
GROUP BY feed, landing_hour
