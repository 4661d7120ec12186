SELECT dispatching_base_num, count(*) AS trip_count
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
GROUP BY ALL
ORDER BY trip_count DESC, dispatching_base_num NULLS FIRST
