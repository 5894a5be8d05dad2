-- Ordered pairs of stations at most a kilometre apart, looked for in bands along the globe's axis.
SELECT * FROM (
    SELECT a.station_id, b.station_id AS other_id,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
           ))) AS distance_m
    FROM {{positioned_stations}} a
    JOIN {{positioned_stations}} b
      ON sin(radians(b.lat)) BETWEEN sin(radians(a.lat)) - 0.0002 AND sin(radians(a.lat)) + 0.0002
     AND a.station_id <> b.station_id
)
WHERE distance_m <= 1000
