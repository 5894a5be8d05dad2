WITH stored AS (
    SELECT 'silver_station_status' AS table_name, data_date, station_id FROM {{silver_station_status}}
    UNION ALL SELECT 'silver_weather', data_date, NULL FROM {{silver_weather}}
    UNION ALL SELECT 'gold_station_weather_hourly', data_hour, station_id
              FROM {{gold_station_weather_hourly}}
    UNION ALL SELECT 'gold_daily_station_summary', data_date, station_id
              FROM {{gold_daily_station_summary}}
)
SELECT table_name, data_date::DATE AS stored_day, count(*) AS row_count,
       CASE WHEN table_name <> 'silver_weather' THEN count(DISTINCT station_id) END AS stations
FROM stored
GROUP BY table_name, stored_day
