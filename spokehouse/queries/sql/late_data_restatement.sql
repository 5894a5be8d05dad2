SELECT data_hour, station_id,
       count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       avg(bikes_available) FILTER (NOT late) AS avg_bikes_before,
       avg(bikes_available) AS avg_bikes_after, max(landing_day) AS last_landing_day,
       (max(landing_day) - data_hour::DATE)::INT AS days_late
FROM (SELECT *, landing_day > data_hour::DATE AS late FROM {{dated_readings}})
GROUP BY data_hour, station_id
HAVING bool_or(late)
