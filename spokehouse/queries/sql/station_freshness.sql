SELECT station_id, landing_day, count(*) AS polls, count(*) - count(lag) AS undated_polls,
       count(*) FILTER (lag > 3600) AS stale_polls, count(*) FILTER (lag <= -3600) AS future_polls,
       max(lag) AS max_lag_seconds, max(reported_at) AS latest_report,
       count(lag) > 0 AND count(lag) = count(*) FILTER (lag > 3600) AS silent
FROM (SELECT *, date_diff('second', reported_at, landing_hour) AS lag FROM {{typed_station_readings}})
WHERE station_id IS NOT NULL
GROUP BY ALL
