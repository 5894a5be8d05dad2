SELECT CASE WHEN grouping(region_id) = 0 AND grouping(data_date) = 0 THEN 'region_day'
            WHEN grouping(region_id) = 0 THEN 'region'
            WHEN grouping(data_date) = 0 THEN 'day' ELSE 'all' END AS level,
       region_id, data_date, count(DISTINCT station_id) AS stations, count(*) AS station_hours,
       avg(h.avg_bikes) AS avg_bikes, sum(h.avg_bikes) / sum(capacity) AS occupancy
FROM (SELECT *, data_hour::DATE AS data_date FROM {{station_hours}}) h
JOIN {{current_listings}} USING (station_id)
WHERE capacity > 0
GROUP BY CUBE (region_id, data_date)
HAVING count(*) > 0
