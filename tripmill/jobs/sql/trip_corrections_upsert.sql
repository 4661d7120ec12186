WITH latest AS (
    FROM trip_corrections
    WHERE change_kind IN ('amend', 'void') AND trip_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1
)
SELECT trip_id,
       coalesce(latest.trip_miles, trips.trip_miles) AS trip_miles,
       coalesce(latest.trip_time, trips.trip_time) AS trip_time,
       coalesce(latest.base_passenger_fare, trips.base_passenger_fare) AS base_passenger_fare,
       coalesce(latest.driver_pay, trips.driver_pay) AS driver_pay,
       correction_id
FROM trips FULL JOIN latest USING (trip_id)
WHERE change_kind IS DISTINCT FROM 'void'
