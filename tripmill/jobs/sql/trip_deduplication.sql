WITH deliveries AS (FROM trips UNION ALL BY NAME FROM later_trips)
SELECT trip_id, received_at, tips, base_passenger_fare,
       count(*) OVER (PARTITION BY trip_id) AS copies
FROM deliveries
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC NULLS LAST, tips DESC NULLS LAST, base_passenger_fare DESC NULLS LAST
) = 1
