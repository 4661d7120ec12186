WITH deliveries AS (FROM trips UNION ALL BY NAME FROM later_trips),
waits AS (
    SELECT Borough,
           date_sub('second', date_trunc('second', request_datetime),
                    date_trunc('second', pickup_datetime)) AS wait
    FROM deliveries LEFT JOIN zones ON PULocationID = LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
)
SELECT Borough, avg(wait / 60) AS avg_wait_minutes, count(*) AS trip_count
FROM waits
WHERE wait >= 0 AND wait < 7200
GROUP BY ALL
