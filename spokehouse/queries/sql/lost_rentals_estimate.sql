WITH steps AS (
    SELECT station_id, reported_at::DATE AS data_date, hour(reported_at) AS hour_of_day,
           second - lag(second) OVER series AS seconds,
           lag(bikes) OVER series = 0 AS is_empty,
           greatest(lag(bikes) OVER series - bikes, 0) AS departures
    FROM {{station_reports}}
    WINDOW series AS (PARTITION BY station_id ORDER BY second)
    QUALIFY seconds <= 7200
), rates AS (
    SELECT station_id, hour_of_day, sum(departures) / sum(seconds) AS rate
    FROM steps
    WHERE NOT is_empty
    GROUP BY ALL
)
SELECT station_id, data_date, sum(departures)::BIGINT AS departures,
       ifnull(sum(seconds) FILTER (is_empty), 0)::BIGINT AS empty_seconds,
       ifnull(sum(seconds) FILTER (is_empty AND rate IS NULL), 0)::BIGINT AS unrated_seconds,
       ifnull(sum(seconds * rate) FILTER (is_empty), 0) AS lost_rentals
FROM steps LEFT JOIN rates USING (station_id, hour_of_day)
GROUP BY ALL
