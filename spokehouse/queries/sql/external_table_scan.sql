SELECT year, month, day, hour, count(*) AS records, count(DISTINCT station_id) AS stations,
       sum(num_bikes_available)::BIGINT AS bikes,
       sum(ifnull(len(vehicle_types_available), 0))::BIGINT AS vehicle_entries
FROM station_status
GROUP BY ALL
