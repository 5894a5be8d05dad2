SELECT * EXCLUDE (ingest_date)
FROM {{loaded_weather}}
WHERE dt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dt
    ORDER BY ingest_date DESC, year DESC, month DESC, day DESC, hour DESC, city_id DESC,
             city_name DESC, timezone DESC, visibility DESC, temperature DESC,
             feels_like_temperature DESC, pressure DESC, humidity_pct DESC, wind_speed DESC,
             wind_direction_deg DESC, wind_gust DESC, cloudiness_pct DESC, sunrise_ts DESC,
             sunset_ts DESC, weather_main DESC, weather_description DESC, rain_1h DESC,
             rain_3h DESC, snow_1h DESC, snow_3h DESC
) = 1
