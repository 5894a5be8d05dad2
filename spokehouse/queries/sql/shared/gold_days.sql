-- The rows, stations and mean bikes of each day of both gold tables.
SELECT table_name, moment::DATE AS stored_day, count(*) AS row_count,
       count(DISTINCT station_id) AS stations, avg(bikes) AS avg_bikes
FROM (
    SELECT 'gold_station_weather_hourly', data_hour, station_id, avg_bikes_available
    FROM {{gold_station_weather_hourly}}
    UNION ALL
    SELECT 'gold_daily_station_summary', data_date, station_id, daily_avg_bikes_available
    FROM {{gold_daily_station_summary}}
) AS gold(table_name, moment, station_id, bikes)
GROUP BY ALL
