WITH covered AS (
    SELECT DISTINCT alert_id, unnest(station_ids) AS station_id,
           strptime(year || month || day || hour, '%Y%m%d%H') AS landing_hour
    FROM system_alerts
)
SELECT alert_id, station_id, count(DISTINCT landing_hour) AS alert_hours, count(landing_day) AS polls,
       count(*) FILTER (NOT is_renting) AS closed_polls,
       closed_polls / nullif(polls, 0) AS closed_share, avg(bikes_available) AS avg_bikes
FROM covered LEFT JOIN {{typed_station_readings}} USING (station_id, landing_hour)
WHERE alert_id IS NOT NULL AND station_id IS NOT NULL
GROUP BY alert_id, station_id
