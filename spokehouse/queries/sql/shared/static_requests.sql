-- The manifest of the daily feeds without its random names.
SELECT poll_id, list_index, feed, CASE WHEN NOT no_url THEN endpoint END AS endpoint,
       'static/' || feed || '/' || day_folder || '/' || feed || '_' || stamp AS object_stem
FROM {{feed_requests}}
WHERE feed IS NULL OR feed NOT IN ('station_status', 'system_alerts')
