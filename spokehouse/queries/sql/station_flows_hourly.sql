WITH steps AS (
    SELECT *, bikes - lag(bikes) OVER series AS change
    FROM {{station_reports}}
    WINDOW series AS (PARTITION BY station_id ORDER BY second)
    QUALIFY second - lag(second) OVER series <= 7200
)
SELECT station_id, date_trunc('hour', reported_at) AS data_hour, count(*) AS steps,
       ifnull(sum(change) FILTER (change > 0), 0)::BIGINT AS arrivals,
       ifnull(-sum(change) FILTER (change < 0), 0)::BIGINT AS departures,
       sum(change)::BIGINT AS net_change
FROM steps
GROUP BY ALL
