WITH measured AS (
    SELECT *, trip_miles / (trip_time / 3600) AS mph,
           date_sub('second', date_trunc('second', request_datetime),
                    date_trunc('second', pickup_datetime)) AS wait
    FROM trips LEFT JOIN zones ON PULocationID = LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
)
SELECT Borough, count(*) AS valid_trips, count(*) FILTER (wait IS NULL) AS wait_unknown,
       count(*) FILTER (wait < 0) AS wait_negative, count(*) FILTER (wait >= 7200) AS wait_too_long,
       count(*) - count(*) FILTER (mph > 0 AND mph < 100) AS speed_cut
FROM measured
GROUP BY Borough
