SELECT poll_id, feed, fetched AS fetched_at,
       CASE WHEN document IS NULL THEN 'invalid'
            WHEN json_type(document -> 'data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN json_type(record_list) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN json_array_length(record_list) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       ifnull(json_array_length(record_list), 0)::BIGINT AS records,
       nullif(min(poll_id) OVER (PARTITION BY feed, fetched, payload), poll_id) AS retry_of
FROM {{feed_documents}}
