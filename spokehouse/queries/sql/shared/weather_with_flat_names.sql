-- The table weather_obs with one column per nested field.
SELECT
    cod, name, id, dt, base, timezone, visibility,
    clouds['all'] AS clouds_all,
    wind['gust'] AS wind_gust, wind['deg'] AS wind_deg, wind['speed'] AS wind_speed,
    sys['sunset'] AS sys_sunset, sys['id'] AS sys_id, sys['sunrise'] AS sys_sunrise,
    sys['country'] AS sys_country, sys['type'] AS sys_type,
    main['grnd_level'] AS main_grnd_level, main['pressure'] AS main_pressure,
    main['sea_level'] AS main_sea_level, main['temp'] AS main_temp,
    main['temp_max'] AS main_temp_max, main['temp_min'] AS main_temp_min,
    main['humidity'] AS main_humidity, main['feels_like'] AS main_feels_like,
    coord['lat'] AS coord_lat, coord['lon'] AS coord_lon,
    rain['1h'] AS rain_1h, rain['3h'] AS rain_3h, snow['1h'] AS snow_1h, snow['3h'] AS snow_3h,
    weather, year, month, day, hour, ingest_date
FROM weather_obs
