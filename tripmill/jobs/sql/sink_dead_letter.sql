SELECT * FROM trips WHERE trip_miles <= 0 OR trip_time <= 0 OR base_passenger_fare < 0
