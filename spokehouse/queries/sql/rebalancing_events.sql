WITH triples AS (
    SELECT station_id, reported_at, lag(reported_at) OVER series AS previous_at,
           lag(bikes) OVER series AS bikes_before, bikes AS bikes_after,
           lead(bikes) OVER series AS bikes_next
    FROM {{station_reports}}
    WINDOW series AS (PARTITION BY station_id ORDER BY second)
)
SELECT * EXCLUDE (bikes_next),
       CASE WHEN bikes_after > bikes_before THEN 'delivery' ELSE 'pickup' END AS direction
FROM triples
WHERE reported_at <= previous_at + INTERVAL 30 MINUTE
  AND abs(bikes_after - bikes_before) >= 10
  AND (bikes_next - bikes_before) * sign(bikes_after - bikes_before) >= 10
