WITH requests AS (
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND shared_request_flag = 'Y' AND PULocationID IS NOT NULL AND request_datetime IS NOT NULL
),
unmatched AS (
    SELECT PULocationID,
           (SELECT count(*)
            FROM requests AS other
            WHERE other.PULocationID = this.PULocationID AND other.trip_id <> this.trip_id
              AND other.request_datetime >= this.request_datetime - INTERVAL 15 MINUTE
              AND other.request_datetime <= this.request_datetime + INTERVAL 15 MINUTE) AS partners
    FROM requests AS this
    WHERE shared_match_flag IS DISTINCT FROM 'Y'
)
SELECT PULocationID, count(*) AS unmatched_requests, count(*) FILTER (partners > 0) AS with_partner,
       sum(partners)::BIGINT AS partner_pairs
FROM unmatched
GROUP BY ALL
