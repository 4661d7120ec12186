WITH months AS (
    SELECT license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           list(DISTINCT PULocationID || '>' || DOLocationID) AS routes
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT this.license_num, this.pickup_month, len(this.routes) AS active_routes,
       coalesce(len(list_intersect(this.routes, earlier.routes)), 0) AS kept_routes,
       active_routes - kept_routes AS new_routes,
       coalesce(len(earlier.routes), 0) - kept_routes AS lost_routes
FROM months AS this
LEFT JOIN months AS earlier
       ON this.license_num IS NOT DISTINCT FROM earlier.license_num
      AND this.pickup_month = earlier.pickup_month + INTERVAL 1 MONTH
