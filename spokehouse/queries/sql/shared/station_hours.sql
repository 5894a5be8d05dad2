-- One row per station and reported hour, over the usable bike counts.
SELECT station_id, data_hour, avg(bikes_available) AS avg_bikes,
       min(bikes_available) AS low, max(bikes_available) AS high
FROM {{dated_readings}}
WHERE bikes_available >= 0
GROUP BY ALL
