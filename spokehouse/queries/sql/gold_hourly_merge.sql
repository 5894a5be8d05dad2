SELECT data_hour, station_id,
       avg(bikes_available) AS avg_bikes_available, avg(ebikes_available) AS avg_ebikes_available,
       avg(docks_available) AS avg_docks_available,
       bool_or(is_installed) AS is_installed, bool_or(is_renting) AS is_renting,
       bool_or(is_returning) AS is_returning, count(*) AS readings
FROM {{typed_station_readings}}
GROUP BY ALL
