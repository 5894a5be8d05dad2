-- One row per record of the valid fast polls; hour_failed marks hours with an invalid document.
SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) - 1 AS list_index
FROM (
    SELECT poll_id, feed, fetched, year, month, day, hour, landing_hour,
           bool_or(document IS NULL) OVER (PARTITION BY feed, landing_hour) AS hour_failed,
           json_extract(record_list, '$[*]') AS records
    FROM {{feed_documents}}
)
