SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month FROM trips
