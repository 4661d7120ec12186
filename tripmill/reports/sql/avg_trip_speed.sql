WITH speeds AS (
    SELECT Borough, trip_miles / (trip_time / 3600) AS mph
    FROM trips LEFT JOIN zones ON PULocationID = LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
)
SELECT Borough, avg(mph) AS avg_speed_mph, count(*) AS trip_count
FROM speeds
WHERE mph > 0 AND mph < 100
GROUP BY ALL
