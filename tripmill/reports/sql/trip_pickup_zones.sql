SELECT trip_id, PULocationID, zones.*
FROM trips LEFT JOIN zones ON PULocationID = LocationID
