WITH a AS (SELECT trip_id, trip_miles, trip_time, base_passenger_fare, tips, driver_pay FROM trips),
b AS (
    SELECT trip_id, trip_miles, trip_time, base_passenger_fare, tips, driver_pay FROM later_trips
),
differing AS ((FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a))
SELECT trip_id, coalesce(in_a, 0) AS first_rows, coalesce(in_b, 0) AS later_rows,
       CASE WHEN in_b IS NULL THEN 'only_first' WHEN in_a IS NULL THEN 'only_later'
            WHEN trip_id IN (SELECT trip_id FROM differing) THEN 'changed' ELSE 'same' END AS status
FROM (SELECT trip_id, count(*) AS in_a FROM a GROUP BY ALL)
FULL JOIN (SELECT trip_id, count(*) AS in_b FROM b GROUP BY ALL) USING (trip_id)
