WITH days AS (
    SELECT PULocationID, pickup_datetime::DATE AS trip_date, count(*) AS trip_count
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
    GROUP BY ALL
)
SELECT this.*,
       sum(other.trip_count) FILTER (this.trip_date - other.trip_date < 7) / 7 AS avg_7_days,
       coalesce(max(other.trip_count) FILTER (this.trip_date - other.trip_date = 7), 0)
           AS week_ago_trips
FROM days AS this
JOIN days AS other
  ON this.PULocationID = other.PULocationID AND this.trip_date - other.trip_date BETWEEN 0 AND 7
GROUP BY ALL
