-- The stream must end in the same table as the batch build.
SELECT * FROM {{gold_station_weather_hourly}}
