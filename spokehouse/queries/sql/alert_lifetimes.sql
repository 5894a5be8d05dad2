WITH polls AS (
    SELECT *, strptime(year || month || day || hour, '%Y%m%d%H') AS landing_hour
    FROM system_alerts WHERE alert_id IS NOT NULL
), openings AS (
    SELECT alert_id, landing_hour AS first_hour
    FROM (SELECT DISTINCT alert_id, landing_hour FROM polls)
    QUALIFY (landing_hour <= lag(landing_hour) OVER (PARTITION BY alert_id ORDER BY landing_hour)
                             + INTERVAL 4 HOUR) IS NOT TRUE
)
SELECT polls.alert_id, first_hour, max(landing_hour) AS last_hour,
       count(DISTINCT landing_hour) AS hours_seen, count(*) AS polls,
       count(DISTINCT last_updated) AS revisions,
       len(list_distinct(flatten(list(ifnull(station_ids, [])))))::BIGINT AS stations,
       first(polls.summary ORDER BY last_updated DESC NULLS LAST, polls.summary DESC NULLS LAST) AS summary
FROM polls ASOF JOIN openings ON openings.alert_id = polls.alert_id AND first_hour <= landing_hour
GROUP BY polls.alert_id, first_hour
