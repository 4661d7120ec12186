SELECT service_zone, count(*) AS trip_count,
       sum(driver_pay) / (sum(trip_time) / 3600) AS pay_per_hour
FROM trips LEFT JOIN zones ON PULocationID = LocationID
WHERE driver_pay >= 0 AND trip_time > 0
GROUP BY ALL
