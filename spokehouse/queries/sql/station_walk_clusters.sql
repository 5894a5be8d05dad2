WITH RECURSIVE links AS (SELECT * FROM {{station_distances}} WHERE distance_m <= 300),
reached (station_id, other_id) AS (
    SELECT station_id, station_id FROM {{positioned_stations}}
    UNION
    SELECT reached.station_id, links.other_id FROM reached JOIN links ON links.station_id = reached.other_id
)
SELECT reached.station_id, min(other_id) AS cluster_id,
       (SELECT count(*) FROM links WHERE links.station_id = reached.station_id) AS neighbours,
       count(*) AS cluster_size, sum(ifnull(capacity, 0))::BIGINT AS cluster_capacity
FROM reached JOIN {{positioned_stations}} member ON member.station_id = other_id
GROUP BY reached.station_id
