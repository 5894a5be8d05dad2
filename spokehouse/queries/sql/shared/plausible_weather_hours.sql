-- One row per observed hour, over the readings whose temperature can be real.
SELECT date_trunc('hour', data_date) AS data_hour, max(temperature) AS temperature,
       max(rain_1h) AS rain, bool_or(rain_1h > 0 OR snow_1h > 0) AS wet
FROM {{silver_weather}}
WHERE dt IS NOT NULL AND temperature BETWEEN -50 AND 60
GROUP BY ALL
