WITH visits AS (
    SELECT license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month, PULocationID
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND license_num IS NOT NULL AND pickup_datetime IS NOT NULL
)
SELECT license_num, pickup_month,
       unnest((SELECT list(LocationID) FROM zones WHERE LocationID IS NOT NULL)) AS LocationID
FROM (SELECT DISTINCT license_num, pickup_month FROM visits)
EXCEPT
FROM visits
