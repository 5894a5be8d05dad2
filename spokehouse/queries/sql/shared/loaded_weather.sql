-- Silver weather with the day on which each row was loaded.
SELECT
    make_timestamp(dt * 1000000) AS data_date,
    dt,
    year::BIGINT AS year, month::BIGINT AS month, day::BIGINT AS day, hour::BIGINT AS hour,
    id AS city_id,
    name AS city_name,
    timezone,
    visibility,
    struct_extract(main, 'temp') AS temperature,
    struct_extract(main, 'feels_like') AS feels_like_temperature,
    struct_extract(main, 'pressure') AS pressure,
    struct_extract(main, 'humidity') AS humidity_pct,
    wind['speed'] AS wind_speed,
    wind['deg'] AS wind_direction_deg,
    wind['gust'] AS wind_gust,
    clouds['all'] AS cloudiness_pct,
    make_timestamp(sys['sunrise'] * 1000000) AS sunrise_ts,
    make_timestamp(sys['sunset'] * 1000000) AS sunset_ts,
    weather[1]['main'] AS weather_main,
    weather[1]['description'] AS weather_description,
    ifnull(rain['1h'], 0) AS rain_1h,
    ifnull(rain['3h'], 0) AS rain_3h,
    ifnull(snow['1h'], 0) AS snow_1h,
    ifnull(snow['3h'], 0) AS snow_3h,
    ingest_date
FROM weather_obs
