SELECT trip_id, PULocationID, DOLocationID, base_passenger_fare,
       quantile_disc(base_passenger_fare, 0.5) OVER route AS median_fare,
       count(*) OVER route AS route_trips
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare > 0 AND isfinite(base_passenger_fare)
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
WINDOW route AS (PARTITION BY PULocationID, DOLocationID)
QUALIFY route_trips >= 5 AND base_passenger_fare > 1.5 * median_fare
