SELECT trip_id,
       date_sub('second', date_trunc('second', request_datetime),
                date_trunc('second', pickup_datetime)) AS wait_seconds,
       trip_miles / (trip_time / 3600) AS speed_mph
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
  AND wait_seconds >= 0 AND wait_seconds < 7200 AND speed_mph > 0 AND speed_mph < 100
