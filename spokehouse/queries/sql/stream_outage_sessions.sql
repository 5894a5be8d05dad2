WITH closed AS (
    SELECT station_id, reported_at, count(*) AS polls FROM {{dated_readings}}
    WHERE NOT is_renting GROUP BY ALL
), marked AS (
    SELECT *, reported_at > lag(reported_at) OVER (PARTITION BY station_id ORDER BY reported_at)
                            + INTERVAL 2 HOUR AS after_gap
    FROM closed
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY station_id ORDER BY reported_at) AS outage
    FROM marked
)
SELECT station_id, min(reported_at) AS started_at, max(reported_at) AS last_seen_at,
       sum(polls)::BIGINT AS polls
FROM numbered
GROUP BY station_id, outage
