WITH documents AS (
    SELECT poll_id, make_timestamp(epoch_us(fetched_at)) AS fetched,
           CASE WHEN json_valid(payload) THEN payload::JSON -> 'data' END AS data
    FROM discovery_polls
), links AS (
    SELECT poll_id, fetched, offer.key AS language,
           unnest(json_extract(offer.value, '$.feeds[*]')) AS link
    FROM documents, json_each(data) offer
    WHERE json_type(data) = 'OBJECT'
)
SELECT language, link ->> 'name' AS feed,
       CASE WHEN feed IN ('station_status', 'system_alerts') THEN 'dynamic' ELSE 'static' END AS cadence,
       count(DISTINCT poll_id) AS documents, count(DISTINCT link ->> 'url') AS urls,
       min(fetched) AS first_seen, max(fetched) AS last_seen
FROM links
WHERE (link ->> 'name') IS NOT NULL
GROUP BY ALL
