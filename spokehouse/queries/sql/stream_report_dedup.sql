SELECT DISTINCT station_id, reported_at, bikes_available, ebikes_available, docks_available
FROM {{dated_readings}}
