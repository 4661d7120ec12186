SELECT dispatching_base_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month, base_name,
       count(*) AS total_rows,
       count(*) FILTER (trip_miles <= 0 OR trip_time <= 0 OR base_passenger_fare < 0)
           AS invalid_rows,
       invalid_rows / total_rows * 100 AS error_rate_pct, invalid_rows * 100 > total_rows AS alert
FROM trips LEFT JOIN dispatch_bases ON dispatching_base_num = base_num
GROUP BY 1, 2, 3
