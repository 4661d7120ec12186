WITH requests AS (
    SELECT PULocationID, time_bucket(INTERVAL 10 MINUTE, request_datetime) AS slot
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND PULocationID IS NOT NULL AND request_datetime IS NOT NULL
),
slots AS (SELECT *, hour(slot) AS hour_of_day, count(*) AS n FROM requests GROUP BY ALL),
per_hour AS (SELECT PULocationID, hour_of_day, sum(n) AS hour_total FROM slots GROUP BY ALL),
per_zone AS (
    SELECT PULocationID, count(DISTINCT CAST(slot AS DATE)) AS active_days FROM slots GROUP BY ALL
),
crowded AS (
    SELECT PULocationID, slot, n, hour_total / (6 * active_days) AS usual,
           slot - INTERVAL 10 MINUTE * row_number() OVER (PARTITION BY PULocationID ORDER BY slot)
               AS surge
    FROM slots JOIN per_hour USING (PULocationID, hour_of_day) JOIN per_zone USING (PULocationID)
    WHERE n > 3 * usual + 3
)
SELECT PULocationID, min(slot) AS surge_start, max(slot) + INTERVAL 10 MINUTE AS surge_end,
       CAST(sum(n) AS BIGINT) AS trip_count, sum(usual) AS usual_trips
FROM crowded
GROUP BY PULocationID, surge
