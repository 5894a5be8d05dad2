-- The station records of the valid status polls, typed like bronze.
SELECT
    record ->> 'station_id' AS station_id,
    (record ->> 'last_reported')::BIGINT AS last_reported,
    (record ->> 'num_bikes_available')::BIGINT AS num_bikes_available,
    (record ->> 'num_bikes_disabled')::BIGINT AS num_bikes_disabled,
    (record ->> 'num_ebikes_available')::BIGINT AS num_ebikes_available,
    (record ->> 'num_docks_available')::BIGINT AS num_docks_available,
    (record ->> 'num_docks_disabled')::BIGINT AS num_docks_disabled,
    (record ->> 'num_scooters_available')::BIGINT AS num_scooters_available,
    (record ->> 'num_scooters_unavailable')::BIGINT AS num_scooters_unavailable,
    record ->> 'is_installed' AS is_installed,
    record ->> 'is_renting' AS is_renting,
    record ->> 'is_returning' AS is_returning,
    json_transform(record -> 'vehicle_types_available',
                   '[{"vehicle_type_id": "VARCHAR", "count": "BIGINT"}]') AS vehicle_types_available,
    year, month, day, hour, hour_failed
FROM {{feed_records}}
WHERE feed = 'station_status'
