SELECT station_id, data_hour::DATE AS data_date, count(DISTINCT data_hour) AS observed_hours,
       count(DISTINCT data_hour) FILTER (is_installed) AS installed_hours,
       count(DISTINCT data_hour) FILTER (is_renting) AS renting_hours,
       count(DISTINCT data_hour) FILTER (is_returning) AS returning_hours,
       count(DISTINCT data_hour)
           - count(DISTINCT data_hour) FILTER ((is_installed AND is_renting AND is_returning) IS NOT TRUE)
           AS full_service_hours,
       sum(bikes_disabled) FILTER (counted)
           / nullif(sum(bikes_disabled + bikes_available) FILTER (counted), 0) AS disabled_share
FROM (SELECT *, bikes_disabled >= 0 AND bikes_available >= 0 AS counted FROM {{dated_readings}})
GROUP BY 1, 2
