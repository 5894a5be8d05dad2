SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS row_count,
       count(*) - count(station_id) AS null_ids, count(*) - count(reported_at) AS null_times,
       count(*) FILTER (bikes_available < 0) AS negative_bikes,
       count(*) FILTER (station_id IS NULL OR reported_at IS NULL OR bikes_available < 0) AS failed_rows,
       failed_rows / row_count AS failure_rate
FROM (SELECT *, landing_hour - to_hours(unnest(range(3))) AS window_start FROM {{typed_station_readings}})
GROUP BY window_start
