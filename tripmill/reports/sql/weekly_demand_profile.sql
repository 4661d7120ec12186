SELECT Borough, hour(pickup_datetime)::INTEGER AS pickup_hour,
       count(*) FILTER (isodow(pickup_datetime) = 1) AS mon_trips,
       count(*) FILTER (isodow(pickup_datetime) = 2) AS tue_trips,
       count(*) FILTER (isodow(pickup_datetime) = 3) AS wed_trips,
       count(*) FILTER (isodow(pickup_datetime) = 4) AS thu_trips,
       count(*) FILTER (isodow(pickup_datetime) = 5) AS fri_trips,
       count(*) FILTER (isodow(pickup_datetime) = 6) AS sat_trips,
       count(*) FILTER (isodow(pickup_datetime) = 7) AS sun_trips
FROM trips LEFT JOIN zones ON PULocationID = LocationID
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0 AND pickup_datetime IS NOT NULL
GROUP BY ALL
