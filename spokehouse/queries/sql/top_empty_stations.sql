SELECT data_date,
       (row_number() OVER (PARTITION BY data_date
                           ORDER BY empty_hours DESC, observed_hours, station_id))::INT AS place,
       station_id, empty_hours, observed_hours
FROM (
    SELECT data_hour::DATE AS data_date, station_id, count(*) FILTER (low = 0) AS empty_hours,
           count(*) AS observed_hours
    FROM {{station_hours}} GROUP BY ALL
)
WHERE empty_hours > 0
QUALIFY place <= 10
