WITH uses AS (
    SELECT station_id, 'status' AS used_in FROM station_status
    UNION ALL BY NAME SELECT unnest(station_ids) AS station_id, alert_id FROM system_alerts
    UNION ALL BY NAME SELECT station_id, snapshot_date FROM station_info
), ids AS (
    SELECT station_id, count(used_in) AS status_rows, count(DISTINCT alert_id) AS alerts,
           count(DISTINCT snapshot_date) AS listed_days,
           translate(trim(station_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM uses
    WHERE station_id IS NOT NULL
    GROUP BY station_id
)
SELECT station_id, status_rows, alerts, listed_days,
       CASE WHEN listed_days > 0 AND status_rows > 0 THEN 'matched'
            WHEN listed_days > 0 THEN 'never_polled'
            WHEN lowest IS NOT NULL THEN 'miswritten' ELSE 'unknown' END AS verdict,
       CASE WHEN listed_days > 0 THEN station_id ELSE lowest END AS listed_id
FROM ids
LEFT JOIN (SELECT folded, min(station_id) AS lowest FROM ids WHERE listed_days > 0 GROUP BY folded)
    USING (folded)
