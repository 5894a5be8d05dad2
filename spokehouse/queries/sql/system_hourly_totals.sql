WITH totals AS (
    SELECT data_hour, count(*) AS stations, count(*) FILTER (is_renting) AS renting_stations,
           sum(avg_bikes_available) AS total_bikes, sum(avg_ebikes_available) AS total_ebikes,
           sum(avg_docks_available) AS total_docks
    FROM {{gold_hourly_merge}}
    WHERE station_id IS NOT NULL AND data_hour IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*, max(temperature) AS temperature, max(rain_1h) AS rain_1h
FROM totals LEFT JOIN {{silver_weather}} ON date_trunc('hour', data_date) = data_hour
GROUP BY ALL
