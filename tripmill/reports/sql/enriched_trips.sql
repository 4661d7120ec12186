SELECT trip_id, PULocationID, LocationID, Borough, Zone, pickup_datetime::DATE AS trip_date,
       date_sub('second', date_trunc('second', request_datetime),
                date_trunc('second', pickup_datetime)) / 60 AS wait_time_minutes,
       trip_miles / (trip_time / 3600) AS speed_mph
FROM trips LEFT JOIN zones ON PULocationID = LocationID
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
