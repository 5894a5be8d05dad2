WITH stations AS (
    SELECT landing_hour AS data_hour, count(*) AS polls, count(DISTINCT station_id) AS ids
    FROM {{typed_station_readings}} GROUP BY ALL
), landed AS (
    SELECT strptime(year || month || day || hour, '%Y%m%d%H') AS data_hour, count(*) AS answers
    FROM weather_obs GROUP BY ALL
), observed AS (
    SELECT date_trunc('hour', data_date) AS data_hour, count(*) AS observations
    FROM {{silver_weather}} GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(data_hour), max(data_hour), INTERVAL 1 HOUR)) AS data_hour
    FROM (SELECT data_hour FROM stations UNION ALL SELECT data_hour FROM landed)
)
SELECT data_hour, ifnull(polls, 0) AS station_rows, ifnull(ids, 0) AS stations,
       ifnull(answers, 0) AS weather_landed, ifnull(observations, 0) AS weather_observed,
       CASE WHEN polls IS NULL THEN 'no_stations' WHEN observations IS NULL THEN 'no_weather'
            WHEN observations > 1 THEN 'several_readings' ELSE 'ok' END AS status
FROM hours
LEFT JOIN stations USING (data_hour) LEFT JOIN landed USING (data_hour)
LEFT JOIN observed USING (data_hour)
