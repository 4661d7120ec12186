SELECT trips.license_num,
       CASE WHEN base_num IS NULL THEN 'unregistered'
            WHEN dispatch_bases.license_num = trips.license_num THEN 'own'
            ELSE 'other' END AS base_status,
       count(*) AS trip_count
FROM trips LEFT JOIN dispatch_bases ON dispatching_base_num = base_num
GROUP BY ALL
