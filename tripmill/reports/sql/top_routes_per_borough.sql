WITH routes AS (
    SELECT a.Borough AS pickup_borough, a.Zone AS pickup_zone,
           b.Borough AS dropoff_borough, b.Zone AS dropoff_zone,
           count(*) AS trip_count, avg(base_passenger_fare) AS avg_fare
    FROM trips
    JOIN zones AS a ON PULocationID = a.LocationID
    JOIN zones AS b ON DOLocationID = b.LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY pickup_borough ORDER BY trip_count DESC) AS route_rank
FROM routes
QUALIFY route_rank <= 10
