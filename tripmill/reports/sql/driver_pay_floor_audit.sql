WITH rates AS (
    FROM pay_rates
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY rate_id = max(rate_id) OVER (PARTITION BY license_num, effective_from)
),
rated AS (
    SELECT trips.license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month, rate_id,
           per_mile * trip_miles + per_minute * trip_time / 60 - driver_pay AS shortfall
    FROM trips
    ASOF LEFT JOIN rates
      ON trips.license_num = rates.license_num AND pickup_datetime::DATE >= effective_from
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND isfinite(trip_miles) AND isfinite(driver_pay) AND pickup_datetime IS NOT NULL
)
SELECT license_num, pickup_month, count(*) AS trip_count,
       count(*) FILTER (rate_id IS NULL) AS unrated_trips,
       count(*) FILTER (shortfall > 0.01) AS underpaid_trips,
       coalesce(sum(shortfall) FILTER (shortfall > 0.01), 0) AS total_shortfall
FROM rated
GROUP BY ALL
