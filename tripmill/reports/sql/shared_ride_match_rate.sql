WITH boroughs AS (
    SELECT Borough, count(*) AS shared_requests,
           count(*) FILTER (shared_match_flag = 'Y') AS shared_matches,
           shared_matches / shared_requests * 100 AS pct
    FROM trips LEFT JOIN zones ON PULocationID = LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND shared_request_flag = 'Y'
    GROUP BY 1
)
-- Rounded through text, so that 1.005 gives 1.01.
SELECT * EXCLUDE (pct),
       coalesce(round(TRY_CAST(pct::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, pct) AS match_rate_pct
FROM boroughs
