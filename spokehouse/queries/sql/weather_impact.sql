SELECT weather_main, (floor(temperature / 5) * 5)::INT AS temp_band, count(*) AS station_hours,
       count(DISTINCT data_hour) AS hours, count(DISTINCT station_id) AS stations,
       avg(avg_bikes_available) AS avg_bikes, avg(avg_ebikes_available) AS avg_ebikes,
       avg(avg_docks_available) AS avg_docks,
       count(*) FILTER (avg_bikes_available < 1) / count(*) AS nearly_empty_share
FROM {{gold_station_weather_hourly}}
WHERE station_id IS NOT NULL AND avg_bikes_available IS NOT NULL AND temperature BETWEEN -50 AND 60
GROUP BY ALL
