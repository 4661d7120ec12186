SELECT trip_id, trip_miles, trip_time, base_passenger_fare
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
