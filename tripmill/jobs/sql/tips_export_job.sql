SELECT trip_id, dispatching_base_num, tips,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month
FROM trips
WHERE tips > 0
