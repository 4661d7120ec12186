SELECT trip_id,
       date_sub('second', date_trunc('second', request_datetime),
                date_trunc('second', pickup_datetime)) / 60 AS wait_time_minutes,
       date_sub('second', date_trunc('second', pickup_datetime),
                date_trunc('second', dropoff_datetime)) / 60 AS ride_minutes
FROM trips
