SELECT station_id, count(*) AS hours,
       CASE WHEN least(count(DISTINCT avg_bikes), count(DISTINCT temperature)) > 1
            THEN corr(avg_bikes, temperature) END AS temperature_corr,
       CASE WHEN least(count(DISTINCT avg_bikes), count(DISTINCT rain)) > 1
            THEN corr(avg_bikes, rain) END AS rain_corr
FROM {{station_hours}} JOIN {{plausible_weather_hours}} USING (data_hour)
GROUP BY station_id
HAVING count(*) >= 24
