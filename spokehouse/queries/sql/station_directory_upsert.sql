WITH lists AS (
    SELECT poll_id, make_timestamp(epoch_us(fetched_at)) AS fetched,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data.stations[*]') END AS entries
    FROM static_polls
    WHERE feed = 'station_information'
), updates AS (
    SELECT entry ->> 'station_id' AS station_id, entry ->> 'name' AS name,
           (entry ->> 'lat')::DOUBLE AS lat, (entry ->> 'lon')::DOUBLE AS lon,
           (entry ->> 'capacity')::BIGINT AS capacity, entry ->> 'region_id' AS region_id,
           fetched::DATE AS as_of
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched DESC, poll_id DESC, place DESC) = 1
), applied AS (
    SELECT updates.*, CASE WHEN info_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
    FROM updates LEFT JOIN {{current_listings}} USING (station_id)
    WHERE info_id IS NULL OR as_of >= snapshot_date
)
SELECT * FROM applied
UNION ALL
SELECT station_id, name, lat, lon, capacity, region_id, snapshot_date, 'kept'
FROM {{current_listings}} ANTI JOIN applied USING (station_id)
