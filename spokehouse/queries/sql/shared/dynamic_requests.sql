-- The manifest of the fast feeds without its random names.
SELECT poll_id, list_index, feed, CASE WHEN NOT no_url THEN endpoint END AS endpoint,
       'dynamic/' || feed || '/' || hour_folder || '/' || feed || '_' || stamp AS object_stem
FROM {{feed_requests}}
WHERE feed IN ('station_status', 'system_alerts')
