WITH lags AS (
    SELECT license_num,
           date_diff('second', date_trunc('second', pickup_datetime),
                     date_trunc('second', received_at)) AS seconds
    FROM trips
),
placed AS (
    SELECT license_num, (seconds + 3599) // 3600 AS hours,
           row_number() OVER (PARTITION BY license_num ORDER BY seconds) AS place,
           count(*) OVER (PARTITION BY license_num) AS records
    FROM lags
    WHERE seconds >= 0
)
SELECT license_num, count(*) AS record_count,
       min(hours) FILTER (place * 100 >= records * 50) AS p50_hours,
       min(hours) FILTER (place * 100 >= records * 95) AS p95_hours,
       min(hours) FILTER (place * 100 >= records * 99) AS p99_hours,
       max(hours) AS max_hours
FROM placed
GROUP BY license_num
