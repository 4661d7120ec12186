WITH kept AS (
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND dropoff_datetime > pickup_datetime
),
changes AS (
    SELECT license_num, pickup_datetime AS instant, 1 AS change FROM kept
    UNION ALL
    SELECT license_num, dropoff_datetime, -1 FROM kept
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY license_num ORDER BY instant) AS under_way FROM changes
)
SELECT license_num, instant::DATE AS trip_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE change = 1
QUALIFY row_number() OVER (PARTITION BY license_num, trip_date ORDER BY under_way DESC, instant) = 1
