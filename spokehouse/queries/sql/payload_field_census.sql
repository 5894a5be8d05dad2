WITH objects AS (
    SELECT feed, landing_hour, record, count(*) OVER (PARTITION BY feed, landing_hour) AS all_records
    FROM {{feed_records}}
    WHERE feed IN ('station_status', 'system_alerts') AND json_type(record) = 'OBJECT'
)
SELECT feed, landing_hour, m.key AS member,
       CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list'
                   WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS records, count(*) / max(all_records) AS share
FROM objects, json_each(record) m
GROUP BY ALL
