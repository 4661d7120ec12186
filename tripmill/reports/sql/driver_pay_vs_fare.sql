WITH days AS (
    SELECT pickup_datetime::DATE AS trip_date, sum(driver_pay) AS total_driver_pay,
           sum(base_passenger_fare) AS total_passenger_fare, count(*) AS trip_count,
           total_driver_pay / nullif(total_passenger_fare, 0) * 100 AS pct
    FROM trips LEFT JOIN zones ON PULocationID = LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
    GROUP BY 1
)
-- Rounded through text, so that 1.005 gives 1.01.
SELECT * EXCLUDE (pct),
       coalesce(round(TRY_CAST(pct::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, pct)
           AS driver_share_pct
FROM days
ORDER BY trip_date NULLS FIRST
