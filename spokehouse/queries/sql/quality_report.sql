WITH stations AS (SELECT * FROM {{silver_station_status}}),
     observed AS (SELECT * FROM {{silver_weather}}),
     hourly AS (SELECT * FROM {{gold_station_weather_hourly}}),
     daily AS (SELECT * FROM {{gold_daily_station_summary}})
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('bronze_weather', 'not_null', 'dt', (SELECT count(*) - count(dt) FROM weather_obs)),
    ('bronze_station_status', 'not_null', 'station_id',
        (SELECT count(*) - count(station_id) FROM station_status)),
    ('silver_weather', 'not_null', 'dt', (SELECT count(*) - count(dt) FROM observed)),
    ('silver_weather', 'not_null', 'rain_1h', (SELECT count(*) - count(rain_1h) FROM observed)),
    ('silver_weather', 'not_null', 'rain_3h', (SELECT count(*) - count(rain_3h) FROM observed)),
    ('silver_weather', 'not_null', 'snow_1h', (SELECT count(*) - count(snow_1h) FROM observed)),
    ('silver_weather', 'not_null', 'snow_3h', (SELECT count(*) - count(snow_3h) FROM observed)),
    ('silver_weather', 'accepted_range', 'temperature',
        (SELECT count(*) FROM observed WHERE temperature NOT BETWEEN -50 AND 60)),
    ('silver_weather', 'accepted_range', 'rain_1h', (SELECT count(*) FROM observed WHERE rain_1h < 0)),
    ('silver_weather', 'accepted_range', 'rain_3h', (SELECT count(*) FROM observed WHERE rain_3h < 0)),
    ('silver_weather', 'accepted_range', 'snow_1h', (SELECT count(*) FROM observed WHERE snow_1h < 0)),
    ('silver_weather', 'accepted_range', 'snow_3h', (SELECT count(*) FROM observed WHERE snow_3h < 0)),
    ('silver_weather', 'unique', 'dt', (SELECT count(*) FROM {{check_unique}})),
    ('silver_station_status', 'not_null', 'reported_at',
        (SELECT count(*) - count(reported_at) FROM stations)),
    ('silver_station_status', 'not_null', 'station_id',
        (SELECT count(*) - count(station_id) FROM stations)),
    ('silver_station_status', 'accepted_range', 'bikes_available',
        (SELECT count(*) FROM stations WHERE bikes_available < 0)),
    ('gold_station_weather_hourly', 'not_null', 'data_hour',
        (SELECT count(*) - count(data_hour) FROM hourly)),
    ('gold_station_weather_hourly', 'not_null', 'station_id',
        (SELECT count(*) - count(station_id) FROM hourly)),
    ('gold_station_weather_hourly', 'accepted_range', 'avg_bikes_available',
        (SELECT count(*) FROM hourly WHERE avg_bikes_available < 0)),
    ('gold_station_weather_hourly', 'unique_combination', 'data_hour,station_id',
        (SELECT count(*) FROM (SELECT 1 FROM hourly GROUP BY data_hour, station_id HAVING count(*) > 1))),
    ('gold_daily_station_summary', 'not_null', 'data_date',
        (SELECT count(*) - count(data_date) FROM daily)),
    ('gold_daily_station_summary', 'not_null', 'station_id',
        (SELECT count(*) - count(station_id) FROM daily)),
    ('gold_daily_station_summary', 'unique_combination', 'data_date,station_id',
        (SELECT count(*) FROM (SELECT 1 FROM daily GROUP BY data_date, station_id HAVING count(*) > 1)))
) results (table_name, check_name, column_names, failures)
