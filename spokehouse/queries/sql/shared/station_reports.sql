-- One row per station and report time, with the highest usable bike count.
SELECT station_id, reported_at, epoch(reported_at)::BIGINT AS second, max(bikes_available) AS bikes
FROM {{dated_readings}}
WHERE bikes_available >= 0
GROUP BY ALL
