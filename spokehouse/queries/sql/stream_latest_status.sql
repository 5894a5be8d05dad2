SELECT station_id, reported_at, bikes_available, ebikes_available, docks_available, is_renting,
       count(*) OVER (PARTITION BY station_id) AS polls
FROM {{dated_readings}}
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY reported_at DESC, bikes_available DESC, ebikes_available DESC, docks_available DESC,
             is_renting DESC
) = 1
