SELECT trip_id, pickup_datetime::DATE AS trip_date, received_at::DATE AS received_date
FROM trips
