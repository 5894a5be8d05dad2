WITH station_status AS (SELECT * FROM {{station_records}}),
     weather_obs AS (SELECT * FROM {{weather_records}})
SELECT * FROM {{gold_station_weather_hourly}}
