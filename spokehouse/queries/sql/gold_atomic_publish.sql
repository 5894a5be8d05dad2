-- At the stop readers have only the old release, and afterwards only the new one.
WITH old AS (FROM station_status WHERE year || month || day < '20260224'),
     new AS (FROM station_status WHERE year || month || day >= '20260212')
SELECT 'stopped' AS stage, * FROM (WITH station_status AS (FROM old) FROM {{gold_days}})
UNION ALL
SELECT 'published', * FROM (WITH station_status AS (FROM new) FROM {{gold_days}})
