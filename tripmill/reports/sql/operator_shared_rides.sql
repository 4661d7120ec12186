SELECT license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (shared_request_flag = 'Y') AS shared_requests,
       count(*) FILTER (shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matches,
       count(*) FILTER (shared_request_flag IS DISTINCT FROM 'Y' AND shared_match_flag = 'Y')
           AS unrequested_matches
FROM trips
WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
GROUP BY ALL
