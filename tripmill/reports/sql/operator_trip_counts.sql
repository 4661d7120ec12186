SELECT license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS trip_count
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
GROUP BY ALL
