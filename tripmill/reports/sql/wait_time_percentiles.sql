WITH waits AS (
    SELECT Borough,
           date_sub('second', date_trunc('second', request_datetime),
                    date_trunc('second', pickup_datetime)) AS wait
    FROM trips LEFT JOIN zones ON PULocationID = LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
),
sorted AS (
    SELECT Borough, count(*) AS trip_count, list(wait ORDER BY wait) AS waits
    FROM waits
    WHERE wait >= 0 AND wait < 7200
    GROUP BY ALL
)
SELECT Borough, trip_count,
       waits[(trip_count * 50 + 99) // 100] AS p50_seconds,
       waits[(trip_count * 90 + 99) // 100] AS p90_seconds,
       waits[(trip_count * 99 + 99) // 100] AS p99_seconds
FROM sorted
