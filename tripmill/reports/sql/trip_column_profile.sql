WITH numbers AS (
    SELECT column_name, count(*) AS n, count(cell) AS filled, count(DISTINCT cell) AS different,
           min(cell) FILTER (NOT isnan(cell)) AS low, max(cell) FILTER (NOT isnan(cell)) AS high
    FROM trips UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (trip_miles, base_passenger_fare, tolls, tips, driver_pay))
    GROUP BY ALL
),
integers AS (
    SELECT column_name, count(*) AS n, count(cell) AS filled, count(DISTINCT cell) AS different,
           min(cell)::DOUBLE AS low, max(cell)::DOUBLE AS high
    FROM trips UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (trip_id, PULocationID, DOLocationID, trip_time))
    GROUP BY ALL
),
texts AS (
    SELECT column_name, count(*) AS n, count(cell) AS filled, count(DISTINCT cell) AS different,
           max(length(cell)) AS max_length
    FROM trips UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (license_num, dispatching_base_num, shared_request_flag,
                                 shared_match_flag, dispatch_note))
    GROUP BY ALL
),
times AS (
    SELECT column_name, count(*) AS n, count(cell) AS filled, count(DISTINCT cell) AS different
    FROM trips UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (request_datetime, pickup_datetime, dropoff_datetime, received_at))
    GROUP BY ALL
)
SELECT column_name, coalesce(n, 0) AS row_count, coalesce(n - filled, 0) AS null_count,
       coalesce(different, 0) AS distinct_count, low AS min_number, high AS max_number, max_length
FROM (DESCRIBE trips)
LEFT JOIN (FROM numbers UNION ALL BY NAME FROM integers
           UNION ALL BY NAME FROM texts UNION ALL BY NAME FROM times) USING (column_name)
