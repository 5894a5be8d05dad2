WITH counts AS (
    SELECT station_id, kind, reported_at, max(value) AS value
    FROM (
        SELECT *, unnest(['empty', 'full']) AS kind, unnest([bikes_available, docks_available]) AS value
        FROM {{dated_readings}}
    )
    WHERE value >= 0
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (value > 0) OVER series AS stocked_so_far,
           lead(reported_at) OVER series AS next_at
    FROM counts
    WINDOW series AS (PARTITION BY station_id, kind ORDER BY reported_at)
)
SELECT station_id, kind, min(reported_at) AS started_at,
       last(next_at ORDER BY reported_at) AS ended_at,
       date_diff('second', started_at, ended_at) AS duration_seconds, count(*) AS reports
FROM numbered
WHERE value = 0
GROUP BY station_id, kind, stocked_so_far
