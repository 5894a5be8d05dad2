WITH entries AS (
    SELECT station_id, make_timestamp(last_reported * 1000000)::DATE AS data_date,
           entry['vehicle_type_id'] AS vehicle_type_id, entry['count'] AS vehicles
    FROM (SELECT *, unnest(vehicle_types_available) AS entry FROM station_status)
)
SELECT station_id, data_date, vehicle_type_id, count(*) AS entries,
       count(*) FILTER (vehicles = 0) AS zero_entries, avg(vehicles) AS avg_count,
       max(vehicles) AS max_count,
       sum(vehicles) / nullif(sum(sum(vehicles)) OVER (PARTITION BY station_id, data_date), 0)
           AS type_share
FROM entries
WHERE COLUMNS(*) IS NOT NULL
GROUP BY station_id, data_date, vehicle_type_id
