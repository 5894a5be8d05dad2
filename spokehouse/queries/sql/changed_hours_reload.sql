WITH landed AS (
    SELECT *, hour(fetched) % 2 = 1 AND minute(fetched) >= 10 AS late
    FROM {{feed_documents}}
    WHERE feed IN ('station_status', 'system_alerts')
), hours AS (
    SELECT run_number::INT AS run_number, feed, landing_hour, count(*) AS documents,
           bool_or(document IS NULL) AS broken,
           ifnull(sum(json_array_length(record_list)), 0)::BIGINT AS found
    FROM range(1, 4) AS runs(run_number) JOIN landed ON run_number > 1 OR NOT late
    GROUP BY ALL
), actions AS (
    SELECT *, CASE WHEN documents = lag(documents) OVER in_order THEN 'unchanged'
                   WHEN broken THEN 'failed' WHEN found = 0 THEN 'skipped' ELSE 'written' END AS action
    FROM hours
    WINDOW in_order AS (PARTITION BY feed, landing_hour ORDER BY run_number)
)
SELECT run_number, feed, landing_hour, documents, action,
       ifnull(last_value(CASE WHEN action = 'written' THEN found END IGNORE NULLS)
                  OVER (PARTITION BY feed, landing_hour ORDER BY run_number), 0) AS records
FROM actions
