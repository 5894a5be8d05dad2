WITH minutes AS (
    SELECT DISTINCT feed, date_trunc('minute', fetched) AS due
    FROM {{feed_documents}}
    WHERE feed IN ('station_status', 'system_alerts')
)
SELECT feed, due + INTERVAL 1 MINUTE AS first_missed,
       lead(due) OVER (PARTITION BY feed ORDER BY due) AS resumed_at,
       date_diff('minute', first_missed, resumed_at) AS missed_polls
FROM minutes
QUALIFY missed_polls > 0
