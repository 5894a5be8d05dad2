SELECT 'silver_station_status' AS table_name, 'bikes_available' AS column_name, station_id,
       reported_at AS event_time, bikes_available::DOUBLE AS bad_value
FROM {{silver_station_status}}
WHERE bikes_available < 0
UNION ALL
SELECT 'silver_weather', column_name, NULL, data_date, value
FROM (
    SELECT data_date,
           unnest(['temperature', 'rain_1h', 'rain_3h', 'snow_1h', 'snow_3h']) AS column_name,
           unnest([temperature, rain_1h, rain_3h, snow_1h, snow_3h]) AS value
    FROM {{silver_weather}}
)
WHERE CASE column_name WHEN 'temperature' THEN value NOT BETWEEN -50 AND 60 ELSE value < 0 END
