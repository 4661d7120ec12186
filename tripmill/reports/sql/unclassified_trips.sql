SELECT trip_id, trip_miles, trip_time, base_passenger_fare,
       concat_ws(',', if(trip_miles IS NULL, 'trip_miles', NULL),
                 if(trip_time IS NULL, 'trip_time', NULL),
                 if(base_passenger_fare IS NULL, 'base_passenger_fare', NULL)) AS missing_columns
FROM trips
WHERE (trip_miles <= 0 OR trip_time <= 0 OR base_passenger_fare < 0) IS NULL
