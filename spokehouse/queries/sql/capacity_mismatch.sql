WITH listed AS (
    SELECT station_id, snapshot_date, capacity FROM station_info
    QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_date ORDER BY info_id DESC) = 1
), compared AS (
    SELECT polls.station_id, landing_day, capacity,
           bikes_available + bikes_disabled + docks_available + docks_disabled AS total
    FROM {{typed_station_readings}} polls
    ASOF LEFT JOIN listed ON listed.station_id = polls.station_id AND snapshot_date <= landing_day
    WHERE polls.station_id IS NOT NULL
)
SELECT station_id, landing_day, capacity, count(total) AS checked_rows,
       CASE WHEN capacity IS NOT NULL THEN count(*) FILTER (total > capacity) END AS over_rows,
       CASE WHEN capacity IS NOT NULL THEN count(*) FILTER (total < capacity) END AS under_rows,
       max(abs(total - capacity)) AS max_gap
FROM compared
GROUP BY station_id, landing_day, capacity
