SELECT dt, count(*) AS n_records FROM weather_obs WHERE dt IS NOT NULL GROUP BY dt HAVING count(*) > 1
