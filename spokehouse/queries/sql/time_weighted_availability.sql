WITH spans AS (
    SELECT *, least(lead(reported_at) OVER (PARTITION BY station_id ORDER BY second),
                    reported_at + INTERVAL 2 HOUR) AS until
    FROM {{station_reports}}
), parts AS (
    SELECT *, date_diff('second', greatest(reported_at, data_date::TIMESTAMP),
                        least(until, (data_date + 1)::TIMESTAMP)) AS seconds
    FROM (SELECT *, unnest([reported_at::DATE, reported_at::DATE + 1]) AS data_date FROM spans)
)
SELECT station_id, data_date, sum(seconds)::BIGINT AS covered_seconds,
       ifnull(sum(seconds) FILTER (bikes = 0), 0)::BIGINT AS empty_seconds,
       sum(bikes * seconds) / sum(seconds) AS avg_bikes
FROM parts
WHERE seconds > 0
GROUP BY ALL
