SELECT row_number() OVER dearest_first AS sort_position,
       trip_id, pickup_datetime, base_passenger_fare
FROM trips
WINDOW dearest_first AS (
    ORDER BY base_passenger_fare DESC NULLS LAST, pickup_datetime NULLS FIRST, trip_id
)
