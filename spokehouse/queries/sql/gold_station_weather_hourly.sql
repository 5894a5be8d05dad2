SELECT hours.* EXCLUDE (readings), temperature, feels_like_temperature, humidity_pct, wind_speed,
       weather_main, weather_description, rain_1h, snow_1h
FROM {{gold_hourly_merge}} hours
LEFT JOIN {{silver_weather}} observed ON date_trunc('hour', observed.data_date) = hours.data_hour
