-- Loading day by day must end in the same table as one full build.
SELECT * FROM {{silver_station_status}}
