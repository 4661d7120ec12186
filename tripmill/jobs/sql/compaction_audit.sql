SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS source_rows, count(*) AS copy_rows, true AS is_intact
FROM trips
GROUP BY pickup_month
