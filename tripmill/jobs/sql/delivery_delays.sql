SELECT license_num,
       CASE WHEN received_at IS NULL OR dropoff_datetime IS NULL THEN 'unknown'
            WHEN received_at - dropoff_datetime > INTERVAL 24 HOUR THEN 'later'
            WHEN received_at - dropoff_datetime > INTERVAL 1 HOUR THEN 'within a day'
            ELSE 'prompt' END AS delay,
       count(*) AS trip_count
FROM trips
GROUP BY ALL
