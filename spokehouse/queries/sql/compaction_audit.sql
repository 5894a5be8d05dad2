WITH polls AS (
    SELECT poll_id, feed, date_trunc('hour', fetched_at) AS landing_hour, verdict, records
    FROM {{snapshot_triage}}
    WHERE feed IN ('station_status', 'system_alerts')
), hours AS (
    SELECT unnest(generate_series(min(landing_hour), max(landing_hour), INTERVAL 1 HOUR)) AS landing_hour
    FROM polls
), counts AS (
    SELECT feed, landing_hour, count(poll_id) AS documents,
           count(*) FILTER (verdict = 'invalid') AS invalid_documents,
           count(*) FILTER (verdict IN ('no_data', 'no_list', 'empty')) AS empty_documents,
           ifnull(sum(records), 0)::BIGINT AS records_found
    FROM (SELECT landing_hour, unnest(['station_status', 'system_alerts']) AS feed FROM hours)
    LEFT JOIN polls USING (feed, landing_hour)
    GROUP BY ALL
)
SELECT *, CASE WHEN invalid_documents = 0 THEN records_found ELSE 0 END AS records_written,
       CASE WHEN invalid_documents > 0 THEN 'failed'
            WHEN records_found = 0 THEN 'skipped' ELSE 'written' END AS status
FROM counts
