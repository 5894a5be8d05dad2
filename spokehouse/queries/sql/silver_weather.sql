SELECT * EXCLUDE (ingest_date) FROM {{loaded_weather}}
