WITH used AS (SELECT PULocationID, count(*) AS trips FROM trips GROUP BY ALL),
listed AS (
    SELECT LocationID, count(*) AS listings FROM zones WHERE LocationID IS NOT NULL GROUP BY ALL
)
SELECT coalesce(PULocationID, LocationID) AS location_id,
       coalesce(trips, 0) AS trip_count, coalesce(listings, 0) AS lookup_rows,
       CASE WHEN lookup_rows = 0 THEN 'missing' WHEN lookup_rows > 1 THEN 'repeated'
            WHEN trip_count = 0 THEN 'unused' ELSE 'ok' END AS status,
       if(lookup_rows > 1, trip_count * (lookup_rows - 1), 0) AS extra_rows
FROM used FULL JOIN listed ON PULocationID = LocationID
