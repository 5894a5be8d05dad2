-- Every entry of the English feed lists, with its request path and its folder for either cadence.
WITH lists AS (
    SELECT poll_id, make_timestamp(epoch_us(fetched_at)) AS fetched,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data.en.feeds[*]') END AS links
    FROM discovery_polls
), entries AS (
    SELECT poll_id, fetched, unnest(links) AS link, generate_subscripts(links, 1) - 1 AS list_index
    FROM lists
)
SELECT poll_id, list_index::INT AS list_index, link ->> 'name' AS feed,
       regexp_replace(split_part(split_part(link ->> 'url', '#', 1), '?', 1),
                      '^([a-zA-Z]+:)?//[^/]*', '') AS endpoint,
       strftime(fetched, 'year=%Y/month=%m/day=%d') AS day_folder,
       strftime(fetched, 'year=%Y/month=%m/day=%d/hour=%H') AS hour_folder,
       strftime(fetched, '%Y%m%d_%H%M%S') AS stamp,
       link ->> 'url' IS NULL AS no_url
FROM entries
