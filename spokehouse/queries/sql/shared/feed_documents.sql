-- The fast polls with their landing hour; document is null unless the payload is a JSON object.
SELECT *,
       strftime(fetched, '%Y') AS year, strftime(fetched, '%m') AS month,
       strftime(fetched, '%d') AS day, strftime(fetched, '%H') AS hour,
       date_trunc('hour', fetched) AS landing_hour,
       document -> 'data' -> (CASE feed WHEN 'station_status' THEN 'stations' ELSE 'alerts' END)
           AS record_list
FROM (
    SELECT poll_id, feed, payload, make_timestamp(epoch_us(fetched_at)) AS fetched,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload::JSON END AS document
    FROM feed_polls
)
