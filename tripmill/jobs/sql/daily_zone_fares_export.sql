SELECT PULocationID, pickup_datetime::DATE AS trip_date, count(*) AS trip_count,
       sum(base_passenger_fare) AS total_fare
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
GROUP BY ALL
