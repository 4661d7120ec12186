-- Rounded through text, so that 1.005 gives 1.01.
SELECT trip_id,
       coalesce(round(TRY_CAST(pct::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, pct)
           AS driver_share_pct
FROM (SELECT trip_id, driver_pay / nullif(base_passenger_fare, 0) * 100 AS pct FROM trips)
