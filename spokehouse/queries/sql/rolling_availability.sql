SELECT now.station_id, now.data_hour, now.avg_bikes, count(*) OVER last_day AS hours_24h,
       avg(now.avg_bikes) OVER last_day AS avg_24h, min(now.avg_bikes) OVER last_day AS min_24h,
       max(now.avg_bikes) OVER last_day AS max_24h, earlier.avg_bikes AS week_ago_bikes
FROM {{station_hours}} now
LEFT JOIN {{station_hours}} earlier
  ON earlier.station_id = now.station_id AND earlier.data_hour = now.data_hour - INTERVAL 168 HOUR
WINDOW last_day AS (
    PARTITION BY now.station_id ORDER BY now.data_hour RANGE INTERVAL 23 HOUR PRECEDING
)
