SELECT 'station_id' AS column_name, landing_hour, station_id, reported_at, bikes_available
FROM {{typed_station_readings}} WHERE station_id IS NULL
UNION ALL
SELECT 'reported_at', landing_hour, station_id, reported_at, bikes_available
FROM {{typed_station_readings}} WHERE reported_at IS NULL
