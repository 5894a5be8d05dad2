WITH hours AS (SELECT * FROM {{station_hours}} SEMI JOIN {{positioned_stations}} USING (station_id)),
nearest AS (
    SELECT empty.station_id, empty.data_hour, other_id AS alternative_id, distance_m,
           stocked.low AS alternative_bikes
    FROM hours empty
    JOIN {{station_distances}} USING (station_id)
    JOIN hours stocked ON stocked.station_id = other_id AND stocked.data_hour = empty.data_hour
    WHERE empty.low = 0 AND stocked.low >= 1
    QUALIFY row_number() OVER (PARTITION BY empty.station_id, empty.data_hour
                               ORDER BY round(distance_m, 6), other_id) = 1
)
SELECT station_id, data_hour, alternative_id, distance_m, alternative_bikes
FROM hours LEFT JOIN nearest USING (station_id, data_hour)
WHERE low = 0
