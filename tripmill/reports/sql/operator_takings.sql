SELECT license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       sum(base_passenger_fare) AS total_fare, sum(tolls) AS total_tolls, sum(tips) AS total_tips,
       sum(driver_pay) AS total_driver_pay
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
GROUP BY ALL
