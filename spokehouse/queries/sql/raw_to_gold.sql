WITH station_status AS (SELECT * FROM {{bronze_station_status}}),
     weather_obs AS (SELECT * FROM {{weather_records}} WHERE NOT hour_failed)
SELECT * FROM {{gold_station_weather_hourly}}
