WITH compared AS (
    SELECT station_id, data_hour, high AS peak_bikes, median(high) OVER peers AS median_bikes,
           mad(high::DOUBLE) OVER peers AS mad_bikes
    FROM {{station_hours}}
    WINDOW peers AS (PARTITION BY station_id, hour(data_hour))
    QUALIFY count(*) OVER peers >= 7
)
SELECT *, (peak_bikes - median_bikes) / greatest(mad_bikes, 1) AS score
FROM compared
WHERE abs(score) > 5
