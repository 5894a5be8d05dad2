-- Every station-hour offers itself for six more hours, and the freshest offer for an hour wins.
SELECT station_id, data_hour + to_hours(stale) AS data_hour, arg_min(avg_bikes, stale) AS avg_bikes,
       min(stale)::INT AS hours_stale
FROM (SELECT *, unnest(range(7)) AS stale FROM {{station_hours}})
GROUP BY 1, 2
