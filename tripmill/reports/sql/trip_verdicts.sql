SELECT trip_id,
       CASE WHEN trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0 THEN 'valid'
            WHEN trip_miles <= 0 OR trip_time <= 0 OR base_passenger_fare < 0 THEN 'invalid'
            ELSE 'unclassified' END AS verdict,
       CASE WHEN trip_miles <= 0 THEN 'bad_miles' WHEN trip_time <= 0 THEN 'bad_time'
            WHEN base_passenger_fare < 0 THEN 'bad_fare' END AS first_fault
FROM trips
