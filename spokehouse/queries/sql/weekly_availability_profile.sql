SELECT station_id, isodow(data_hour - INTERVAL 5 HOUR)::INT AS weekday,
       hour(data_hour - INTERVAL 5 HOUR)::INT AS local_hour, count(*) AS hours,
       avg(h.avg_bikes) AS avg_bikes, median(h.avg_bikes) AS median_bikes,
       count(*) FILTER (low = 0) / count(*) AS empty_share
FROM {{station_hours}} h
GROUP BY 1, 2, 3
