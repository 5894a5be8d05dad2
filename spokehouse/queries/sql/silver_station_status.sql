WITH flagged AS (
    SELECT *, list_transform(
        [is_installed, is_renting, is_returning],
        lambda text: CASE WHEN lower(text) IN ('true', 'false') THEN lower(text) = 'true'
                          WHEN regexp_full_match(text, '[+-]?[0-9]+')
                              THEN regexp_matches(text, '[1-9]') END
    ) AS flags
    FROM station_status
)
SELECT
    make_date(year::INT, month::INT, day::INT)::TIMESTAMP AS data_date,
    year::BIGINT AS year, month::BIGINT AS month, day::BIGINT AS day, hour::BIGINT AS hour,
    make_timestamp(last_reported * 1000000) AS reported_at,
    station_id,
    num_docks_available AS docks_available,
    num_docks_disabled AS docks_disabled,
    num_bikes_available AS bikes_available,
    num_bikes_disabled AS bikes_disabled,
    ifnull(num_scooters_available, 0) AS scooters_available,
    ifnull(num_scooters_unavailable, 0) AS scooters_unavailable,
    num_ebikes_available AS ebikes_available,
    flags[1] AS is_installed, flags[2] AS is_renting, flags[3] AS is_returning
FROM flagged
