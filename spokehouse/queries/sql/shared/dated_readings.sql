-- The readings that say which station reported and when.
SELECT * FROM {{typed_station_readings}}
WHERE station_id IS NOT NULL AND reported_at IS NOT NULL
