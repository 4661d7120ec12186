SELECT license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       avg(trip_time) AS avg_trip_seconds, avg(base_passenger_fare) AS avg_fare,
       avg(tips) AS avg_tips
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
GROUP BY ALL
