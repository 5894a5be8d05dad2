-- The stations whose current position is known.
SELECT station_id, lat, lon, capacity FROM {{current_listings}}
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
