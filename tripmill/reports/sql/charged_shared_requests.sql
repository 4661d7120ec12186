SELECT trip_id, base_passenger_fare, shared_match_flag = 'Y' AS was_matched
FROM trips
WHERE shared_request_flag = 'Y' AND shared_match_flag IS NOT NULL AND base_passenger_fare <> 0
