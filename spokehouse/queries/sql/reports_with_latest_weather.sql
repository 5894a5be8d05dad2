WITH observations AS (
    SELECT dt, data_date, max(temperature) AS temperature, max(rain_1h) AS rain_1h
    FROM {{silver_weather}} WHERE dt IS NOT NULL GROUP BY ALL
), latest AS (
    SELECT reports.*, CASE WHEN second - dt <= 7200 THEN dt END AS dt
    FROM {{station_reports}} reports ASOF LEFT JOIN observations ON dt <= second
)
SELECT station_id, reported_at, bikes, data_date AS weather_at, second - dt AS weather_age_seconds,
       temperature, rain_1h
FROM latest LEFT JOIN observations USING (dt)
