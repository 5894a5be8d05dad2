WITH RECURSIVE members (poll_id, list_index, field, value, type) AS (
    SELECT poll_id, list_index, NULL::VARCHAR, record, 'OBJECT'
    FROM {{feed_records}}
    WHERE feed = 'system_alerts' AND json_type(record) = 'OBJECT'
    UNION ALL
    SELECT poll_id, list_index, ifnull(field || '.', '') || inside.key, inside.value, inside.type
    FROM members, json_each(members.value) inside
    WHERE members.type = 'OBJECT'
)
SELECT poll_id, list_index::INT AS list_index, field,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list'
                 WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE kind WHEN 'number' THEN (value ->> '$')::DOUBLE
                 WHEN 'list' THEN json_array_length(value)::DOUBLE END AS number_value
FROM members
WHERE type <> 'OBJECT'
