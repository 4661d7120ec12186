WITH latest AS (
    FROM trip_corrections
    WHERE change_kind IN ('amend', 'void') AND trip_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1
),
dead AS (FROM trips WHERE trip_miles <= 0 OR trip_time <= 0 OR base_passenger_fare < 0),
corrected AS (
    SELECT trip_id, latest.change_kind,
           coalesce(amended.trip_miles, dead.trip_miles) AS trip_miles,
           coalesce(amended.trip_time, dead.trip_time) AS trip_time,
           coalesce(amended.base_passenger_fare, dead.base_passenger_fare) AS base_passenger_fare,
           coalesce(amended.driver_pay, dead.driver_pay) AS driver_pay
    FROM dead
    LEFT JOIN latest USING (trip_id)
    LEFT JOIN (FROM latest WHERE change_kind = 'amend') AS amended USING (trip_id)
)
SELECT trip_id,
       CASE WHEN change_kind IS NULL THEN 'uncorrected' WHEN change_kind = 'void' THEN 'voided'
            WHEN trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0 THEN 'recovered'
            ELSE 'still_bad' END AS outcome,
       trip_miles, trip_time, base_passenger_fare, driver_pay
FROM corrected
