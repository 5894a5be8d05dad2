SELECT record ->> 'alert_id' AS alert_id, record ->> 'type' AS type, record ->> 'summary' AS summary,
       json_transform(record -> 'station_ids', '["VARCHAR"]') AS station_ids,
       record ->> '$.scope.region' AS scope_region,
       (record ->> '$.scope.level')::BIGINT AS scope_level,
       (record ->> 'last_updated')::BIGINT AS last_updated,
       year, month, day, hour
FROM {{feed_records}}
WHERE feed = 'system_alerts' AND NOT hour_failed
