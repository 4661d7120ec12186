SELECT license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS trip_count, count(*) FILTER (tips > 0) AS tipped_trips,
       sum(base_passenger_fare) AS total_fare, sum(tips) AS total_tips,
       avg(trip_time) AS avg_trip_seconds
FROM trips
GROUP BY ALL
