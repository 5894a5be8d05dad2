SELECT data_hour::DATE::TIMESTAMP AS data_date, station_id,
       avg(avg_bikes_available) AS daily_avg_bikes_available,
       min(avg_bikes_available) AS daily_min_bikes_available,
       max(avg_bikes_available) AS daily_max_bikes_available,
       avg(avg_ebikes_available) AS daily_avg_ebikes_available,
       avg(temperature) AS daily_avg_temperature,
       max(rain_1h) AS daily_max_rain_1h,
       count(*) FILTER (rain_1h > 0) > 0 AS was_raining
FROM {{gold_station_weather_hourly}}
GROUP BY ALL
