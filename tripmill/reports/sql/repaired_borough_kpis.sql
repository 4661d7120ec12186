WITH named AS (
    SELECT LocationID, trim(Borough, ' ') AS spelling, lower(spelling) AS name
    FROM zones
    WHERE LocationID IS NOT NULL AND trim(Borough, ' ') <> ''
),
commonest AS (
    SELECT name, first(spelling ORDER BY uses DESC, spelling) AS Borough
    FROM (SELECT name, spelling, count(*) AS uses FROM named GROUP BY ALL)
    GROUP BY name
),
boroughs AS (
    SELECT LocationID, min(Borough) AS Borough FROM named JOIN commonest USING (name) GROUP BY ALL
),
measured AS (
    SELECT Borough, shared_request_flag, shared_match_flag,
           date_diff('second', date_trunc('second', request_datetime),
                     date_trunc('second', pickup_datetime)) / 60 AS wait,
           trip_miles / (trip_time / 3600) AS speed
    FROM trips LEFT JOIN boroughs ON PULocationID = LocationID
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
)
SELECT Borough, count(*) AS total_trips,
       avg(wait) FILTER (wait >= 0 AND wait < 120) AS avg_wait_minutes,
       avg(speed) FILTER (speed > 0 AND speed < 100) AS avg_speed_mph,
       count(*) FILTER (shared_request_flag = 'Y') AS shared_requests,
       count(*) FILTER (shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matches
FROM measured
GROUP BY Borough
