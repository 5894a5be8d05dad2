-- Every empty station with every well-stocked one in reach, per hour, in the order they are tried.
SELECT empty.data_hour, empty.station_id, other_id AS donor_id, distance_m, donor.low AS donor_bikes
FROM {{station_hours}} empty
JOIN {{station_distances}} USING (station_id)
JOIN {{station_hours}} donor ON donor.station_id = other_id AND donor.data_hour = empty.data_hour
WHERE empty.low = 0 AND donor.low >= 15
ORDER BY round(distance_m, 6), empty.station_id, donor_id
