SELECT *, pickup_datetime::DATE AS trip_date,
       date_sub('second', date_trunc('second', request_datetime),
                date_trunc('second', pickup_datetime)) / 60 AS wait_time_minutes,
       trip_miles / (nullif(trip_time, 0) / 3600) AS speed_mph
FROM trips
