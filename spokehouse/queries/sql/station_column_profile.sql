SELECT make_date(year::INT, month::INT, day::INT) AS landing_day, column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM station_status
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    num_bikes_available, num_bikes_disabled, num_ebikes_available, num_docks_available,
    num_docks_disabled, num_scooters_available, num_scooters_unavailable
))
GROUP BY ALL
