WITH routes AS (
    SELECT license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           PULocationID, DOLocationID, count(*) AS trips, avg(base_passenger_fare) AS fare
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare > 0
      AND isfinite(base_passenger_fare)
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT a.license_num, a.pickup_month, count(*) AS compared_routes,
       CAST(sum(a.trips) AS BIGINT) AS compared_trips,
       100 * sqrt(sum(a.fare * b.trips) / sum(b.fare * b.trips)
                  * (sum(a.fare * a.trips) / sum(b.fare * a.trips))) AS price_index
FROM routes AS a
JOIN routes AS b
  ON a.license_num IS NOT DISTINCT FROM b.license_num
 AND a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
 AND a.pickup_month = b.pickup_month + INTERVAL 1 MONTH
GROUP BY ALL
