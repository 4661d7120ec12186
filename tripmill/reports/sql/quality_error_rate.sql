SELECT count(*) AS total_rows,
       count(*) FILTER (trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)
           AS valid_rows,
       count(*) FILTER (trip_miles <= 0 OR trip_time <= 0 OR base_passenger_fare < 0)
           AS invalid_rows,
       total_rows - valid_rows - invalid_rows AS unclassified_rows,
       coalesce(invalid_rows / nullif(total_rows, 0) * 100, 0) AS error_rate_pct,
       invalid_rows * 100 > total_rows AS alert
FROM trips
