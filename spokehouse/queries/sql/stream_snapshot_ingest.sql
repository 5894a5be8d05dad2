SELECT * EXCLUDE (hour_failed) FROM {{station_records}}
