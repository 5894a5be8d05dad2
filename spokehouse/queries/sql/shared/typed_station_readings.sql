-- Silver station readings with their landing hour and landing day.
SELECT *, data_date + to_hours(hour) AS landing_hour, data_date::DATE AS landing_day,
       date_trunc('hour', reported_at) AS data_hour
FROM {{silver_station_status}}
