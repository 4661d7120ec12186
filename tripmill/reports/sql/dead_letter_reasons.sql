SELECT license_num,
       coalesce(trip_miles <= 0, false) AS bad_miles,
       coalesce(trip_time <= 0, false) AS bad_time,
       coalesce(base_passenger_fare < 0, false) AS bad_fare,
       count(*) AS trip_count
FROM trips
WHERE trip_miles <= 0 OR trip_time <= 0 OR base_passenger_fare < 0
GROUP BY ALL
