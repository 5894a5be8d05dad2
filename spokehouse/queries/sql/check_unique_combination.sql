SELECT data_hour, station_id, count(*) AS n_records
FROM {{gold_station_weather_hourly}}
GROUP BY ALL
HAVING count(*) > 1
