-- The valid lines of the weather answers, typed like bronze.
WITH lines AS (
    SELECT make_timestamp(epoch_us(fetched_at)) AS fetched,
           unnest(string_split(payload, chr(10))) AS line
    FROM weather_polls
), assessed AS (
    SELECT fetched,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS document
    FROM lines
    WHERE regexp_matches(line, '\S')
), marked AS (
    SELECT *, bool_or(document IS NULL) OVER (PARTITION BY date_trunc('hour', fetched)) AS hour_failed
    FROM assessed
)
SELECT
    unnest(json_transform(document, '{
        "cod": "BIGINT", "name": "VARCHAR", "id": "BIGINT", "dt": "BIGINT", "base": "VARCHAR",
        "timezone": "BIGINT", "visibility": "BIGINT", "clouds": {"all": "BIGINT"},
        "wind": {"gust": "DOUBLE", "deg": "BIGINT", "speed": "DOUBLE"},
        "sys": {"sunset": "BIGINT", "id": "BIGINT", "sunrise": "BIGINT", "country": "VARCHAR",
                "type": "BIGINT"},
        "main": {"grnd_level": "BIGINT", "pressure": "BIGINT", "sea_level": "BIGINT",
                 "temp": "DOUBLE", "temp_max": "DOUBLE", "temp_min": "DOUBLE",
                 "humidity": "BIGINT", "feels_like": "DOUBLE"},
        "coord": {"lat": "DOUBLE", "lon": "DOUBLE"},
        "rain": {"1h": "DOUBLE", "3h": "DOUBLE"}, "snow": {"1h": "DOUBLE", "3h": "DOUBLE"},
        "weather": [{"description": "VARCHAR", "icon": "VARCHAR", "main": "VARCHAR", "id": "BIGINT"}]
    }')),
    strftime(fetched, '%Y') AS year, strftime(fetched, '%m') AS month,
    strftime(fetched, '%d') AS day, strftime(fetched, '%H') AS hour,
    fetched::DATE AS ingest_date,
    hour_failed
FROM marked
WHERE document IS NOT NULL
