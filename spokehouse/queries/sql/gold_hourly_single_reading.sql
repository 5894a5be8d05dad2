WITH last_readings AS (
    SELECT date_trunc('hour', data_date) AS observed_hour, temperature, feels_like_temperature,
           humidity_pct, wind_speed, weather_main, weather_description, rain_1h, snow_1h
    FROM {{loaded_weather}}
    QUALIFY row_number() OVER (
        PARTITION BY observed_hour
        ORDER BY dt DESC, ingest_date DESC, temperature DESC, feels_like_temperature DESC,
                 humidity_pct DESC, wind_speed DESC, weather_main DESC, weather_description DESC,
                 rain_1h DESC, snow_1h DESC
    ) = 1
)
SELECT * EXCLUDE (readings, observed_hour)
FROM {{gold_hourly_merge}} LEFT JOIN last_readings ON observed_hour = data_hour
