-- An hour that a late poll fails keeps the rows that its prompt polls gave.
WITH prompt_polls AS (
    SELECT poll_id, feed, fetched AS fetched_at, payload
    FROM {{feed_documents}}
    WHERE hour(fetched) % 2 = 0 OR minute(fetched) < 10
), first_load AS (
    WITH feed_polls AS (FROM prompt_polls) FROM {{bronze_station_status}}
), second_load AS (
    FROM {{bronze_station_status}}
), loaded AS (
    FROM second_load
    UNION ALL
    FROM first_load ANTI JOIN second_load USING (year, month, day, hour)
)
FROM (WITH station_status AS (FROM loaded) FROM {{gold_station_weather_hourly}})
