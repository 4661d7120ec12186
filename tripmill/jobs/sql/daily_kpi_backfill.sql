WITH days AS (
    SELECT pickup_datetime::DATE AS trip_date, sum(driver_pay) AS total_driver_pay,
           sum(base_passenger_fare) AS total_passenger_fare, count(*) AS trip_count,
           bool_or(late) AS has_late_trips
    FROM (SELECT false AS late, * FROM trips
          UNION ALL BY NAME
          SELECT true AS late, * FROM later_trips)
    LEFT JOIN zones ON PULocationID = LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
    GROUP BY ALL
)
SELECT * EXCLUDE (has_late_trips),
       bool_or(has_late_trips) OVER (PARTITION BY date_trunc('month', trip_date)) AS rewritten
FROM days
