SELECT CASE grouping(Borough, Zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END
           AS rollup_level,
       Borough, Zone, count(*) AS trip_count, sum(base_passenger_fare) AS total_fare,
       sum(driver_pay) AS total_driver_pay, count(DISTINCT dispatching_base_num) AS active_bases
FROM trips LEFT JOIN zones ON PULocationID = LocationID
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
GROUP BY ROLLUP (Borough, Zone)
HAVING count(*) > 0
