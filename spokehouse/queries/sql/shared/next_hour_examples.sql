-- The held-out station-hours that directly follow another one.
SELECT now.station_id, now.data_hour, before.avg_bikes AS previous_bikes,
       now.avg_bikes AS actual_bikes, now.low = 0 AS ran_empty
FROM {{station_hours}} now
JOIN {{station_hours}} before
  ON before.station_id = now.station_id AND before.data_hour = now.data_hour - INTERVAL 1 HOUR
WHERE now.data_hour >= TIMESTAMP '2026-02-23'
