SELECT run_id, trip_id, trip_miles, trip_time, base_passenger_fare
FROM (SELECT 'first' AS run_id, * FROM trips
      UNION ALL BY NAME
      SELECT 'second' AS run_id, * FROM later_trips)
WHERE trip_miles <= 0 OR trip_time <= 0 OR base_passenger_fare < 0
