WITH RECURSIVE links AS (
    SELECT PULocationID AS a, DOLocationID AS b, quantile_disc(trip_time, 0.5) AS seconds
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND trip_miles / (trip_time / 3600) < 100 AND PULocationID <> DOLocationID
    GROUP BY ALL
    HAVING count(*) >= 3
),
paths (a, b, seconds) USING KEY (a, b) AS (
    FROM links
    UNION ALL
    SELECT paths.a, links.b, min(paths.seconds + links.seconds)
    FROM paths
    JOIN links ON paths.b = links.a AND paths.a <> links.b
    LEFT JOIN recurring.paths AS known ON known.a = paths.a AND known.b = links.b
    WHERE known.seconds IS NULL OR paths.seconds + links.seconds < known.seconds
    GROUP BY 1, 2
)
SELECT a AS from_location, b AS to_location, paths.seconds AS travel_seconds,
       links.seconds AS direct_seconds
FROM paths LEFT JOIN links USING (a, b)
