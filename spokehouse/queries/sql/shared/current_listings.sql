-- The last loaded row of each station's latest daily list.
SELECT * FROM station_info
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_date DESC, info_id DESC) = 1
