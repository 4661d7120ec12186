WITH deliveries AS (FROM trips UNION ALL BY NAME FROM later_trips)
SELECT 'overwrite' AS save_mode, false AS write_failed, count(*) AS row_count,
       count(DISTINCT trip_id) AS distinct_trips, sum(base_passenger_fare) AS total_fare
FROM later_trips
UNION ALL
SELECT 'append', false, count(*), count(DISTINCT trip_id), sum(base_passenger_fare) FROM deliveries
UNION ALL
SELECT 'ignore', false, count(*), count(DISTINCT trip_id), sum(base_passenger_fare) FROM trips
UNION ALL
SELECT 'errorifexists', true, count(*), count(DISTINCT trip_id), sum(base_passenger_fare) FROM trips
