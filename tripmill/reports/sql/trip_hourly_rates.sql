SELECT trip_id, trip_miles / (nullif(trip_time, 0) / 3600) AS speed_mph,
       driver_pay / (nullif(trip_time, 0) / 3600) AS pay_per_hour
FROM trips
