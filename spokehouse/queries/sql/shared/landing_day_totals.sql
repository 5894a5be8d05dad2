-- The station history per landing day; all days but the latest are closed.
SELECT make_date(year::INT, month::INT, day::INT) AS landing_day,
       landing_day < max(landing_day) OVER () AS closed,
       count(*) AS records, count(DISTINCT station_id) AS stations,
       sum(num_bikes_available)::BIGINT AS bikes
FROM station_status
GROUP BY landing_day
