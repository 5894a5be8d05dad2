SELECT record ->> 'alert_id' AS alert_id, field,
       count(*) OVER sighted AS sightings, min(fetched) OVER sighted AS first_seen,
       fetched AS last_seen, kind, text_value, number_value
FROM {{flatten_alert_records}} JOIN {{feed_records}} USING (poll_id, list_index)
WHERE alert_id IS NOT NULL AND field <> 'alert_id' AND kind <> 'null'
WINDOW sighted AS (PARTITION BY alert_id, field)
QUALIFY row_number() OVER (
    PARTITION BY alert_id, field ORDER BY fetched DESC, poll_id DESC, list_index DESC
) = 1
