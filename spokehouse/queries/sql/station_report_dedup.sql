SELECT station_id, reported_at, count(*) AS polls,
       min(landing_hour) AS first_landing_hour, max(landing_hour) AS last_landing_hour,
       max(r.bikes_available) AS bikes_available, max(r.ebikes_available) AS ebikes_available,
       max(r.docks_available) AS docks_available,
       greatest(count(DISTINCT r.bikes_available), count(DISTINCT r.ebikes_available),
                count(DISTINCT r.docks_available)) > 1 AS conflicting
FROM {{dated_readings}} r
GROUP BY station_id, reported_at
