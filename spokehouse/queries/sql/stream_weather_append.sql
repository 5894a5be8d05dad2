WITH weather_obs AS (SELECT * FROM {{weather_records}})
SELECT * FROM {{weather_with_flat_names}}
