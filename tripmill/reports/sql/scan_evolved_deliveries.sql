WITH deliveries AS (FROM trips UNION ALL BY NAME FROM later_trips)
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, vehicle.kind AS vehicle_kind,
       count(*) AS row_count, count(airport_fee) AS rows_with_fee,
       sum(airport_fee)::DECIMAL(18, 2) AS total_airport_fee
FROM deliveries
GROUP BY ALL
