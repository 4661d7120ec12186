SELECT trip_id, correction_id, issued_at, change_kind,
       trip_miles, trip_time, base_passenger_fare, driver_pay,
       lead(correction_id) OVER in_order AS replaced_by,
       lead(issued_at) OVER in_order AS replaced_at
FROM (SELECT DISTINCT * FROM trip_corrections)
WHERE change_kind IN ('amend', 'void') AND trip_id IS NOT NULL
WINDOW in_order AS (PARTITION BY trip_id ORDER BY issued_at NULLS FIRST, correction_id)
