SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, replaced,
       count(*) AS row_count, sum(base_passenger_fare) AS total_fare
FROM (SELECT false AS replaced, * FROM trips
      UNION ALL BY NAME
      SELECT true AS replaced, * FROM later_trips)
GROUP BY 1, 2
QUALIFY replaced = max(replaced) OVER (PARTITION BY pickup_month)
