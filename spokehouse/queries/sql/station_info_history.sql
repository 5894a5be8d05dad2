WITH days AS (
    SELECT *, row(name, lat, lon, capacity, region_id) AS details
    FROM station_info
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_date ORDER BY info_id DESC) = 1
), starts AS (
    SELECT *, row_number() OVER by_date AS place, count(*) OVER (PARTITION BY station_id) AS listed
    FROM days
    WINDOW by_date AS (PARTITION BY station_id ORDER BY snapshot_date)
    QUALIFY place = 1 OR details IS DISTINCT FROM lag(details) OVER by_date
)
SELECT station_id, (row_number() OVER by_date)::INT AS version, name, lat, lon, capacity, region_id,
       snapshot_date AS valid_from, lead(snapshot_date) OVER by_date AS valid_to,
       ifnull(lead(place) OVER by_date, listed + 1) - place AS snapshots
FROM starts
WINDOW by_date AS (PARTITION BY station_id ORDER BY snapshot_date)
