WITH valid AS (FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0),
ends AS (
    SELECT PULocationID AS location_id, pickup_datetime::DATE AS flow_date, -1 AS flow FROM valid
    UNION ALL
    SELECT DOLocationID, dropoff_datetime::DATE, 1 FROM valid
)
SELECT location_id, flow_date, count(*) FILTER (flow < 0) AS pickups,
       count(*) FILTER (flow > 0) AS dropoffs, sum(flow)::BIGINT AS net_inflow
FROM ends
WHERE location_id IS NOT NULL AND flow_date IS NOT NULL
GROUP BY ALL
