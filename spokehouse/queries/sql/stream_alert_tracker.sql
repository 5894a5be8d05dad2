SELECT alert_id, min(fetched) OVER alert AS first_seen, max(fetched) OVER alert AS last_seen,
       count(*) OVER alert AS sightings, record ->> 'type' AS type, record ->> 'summary' AS summary,
       ifnull(json_array_length(record -> 'station_ids'), 0)::INT AS listed_stations
FROM (SELECT *, record ->> 'alert_id' AS alert_id FROM {{feed_records}})
WHERE feed = 'system_alerts' AND alert_id IS NOT NULL
WINDOW alert AS (PARTITION BY alert_id)
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY fetched DESC, poll_id DESC, list_index DESC) = 1
