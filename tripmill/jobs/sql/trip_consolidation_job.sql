WITH fleet AS (
    WITH split AS (
        SELECT list_transform(
                   regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                   lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS f
        FROM trip_csv_lines
        WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){11}')
    ),
    typed AS (
        SELECT f,
               TRY_CAST(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS trip_id,
               try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS request_datetime,
               try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
               TRY_CAST(regexp_extract(f[4], '^[+-]?\d+$') AS BIGINT) AS PULocationID,
               TRY_CAST(f[5] AS DOUBLE) AS trip_miles,
               TRY_CAST(regexp_extract(f[6], '^[+-]?\d+$') AS BIGINT) AS trip_time,
               TRY_CAST(f[7] AS DOUBLE) AS base_passenger_fare,
               TRY_CAST(f[8] AS DOUBLE) AS driver_pay,
               f[9] AS shared_request_flag, f[10] AS shared_match_flag, f[11] AS dispatch_note
        FROM split
    )
    SELECT * EXCLUDE (f)
    FROM typed
    WHERE list_transform(f[1:8], lambda x: x IS NULL) = [
        trip_id IS NULL, request_datetime IS NULL, pickup_datetime IS NULL, PULocationID IS NULL,
        trip_miles IS NULL, trip_time IS NULL, base_passenger_fare IS NULL, driver_pay IS NULL]
),
app AS (
    WITH objects AS MATERIALIZED (
        SELECT line_text::JSON AS d
        FROM trip_json_lines
        WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
    ),
    well_typed AS MATERIALIZED (
        FROM objects
        WHERE list_has_all(['NULL', 'BIGINT', 'UBIGINT'],
                           json_type(d, ['$.trip_id', '$.PULocationID', '$.trip_time']))
          AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                           json_type(d, ['$.trip_miles', '$.base_passenger_fare', '$.driver_pay'])
                           || json_type(d, '$.fees[*].amount'))
          AND list_has_all(['NULL', 'VARCHAR'],
                           json_type(d, ['$.shared.request_flag', '$.shared.match_flag'])
                           || json_type(d, '$.fees[*].kind'))
          AND list_has_all(['NULL', 'OBJECT'],
                           json_type(d, ['$.shared']) || json_type(d, '$.fees[*]'))
          AND list_has_all(['NULL', 'ARRAY'], json_type(d, ['$.fees']))
          AND ((d ->> '$.pickup_datetime') IS NULL
               OR TRY_CAST(d ->> '$.pickup_datetime' AS TIMESTAMP) IS NOT NULL)
    )
    SELECT (d ->> '$.trip_id')::BIGINT AS trip_id,
           (d ->> '$.pickup_datetime')::TIMESTAMP AS pickup_datetime,
           (d ->> '$.PULocationID')::BIGINT AS PULocationID,
           (d ->> '$.trip_miles')::DOUBLE AS trip_miles,
           (d ->> '$.trip_time')::BIGINT AS trip_time,
           (d ->> '$.base_passenger_fare')::DOUBLE AS base_passenger_fare,
           (d ->> '$.driver_pay')::DOUBLE AS driver_pay,
           d ->> '$.shared.request_flag' AS shared_request_flag,
           d ->> '$.shared.match_flag' AS shared_match_flag,
           if(json_type(d, '$.fees') = 'ARRAY', json_array_length(d, '$.fees'), NULL)::INTEGER
               AS fee_count
    FROM well_typed
),
records AS (
    SELECT *, trip_id IS NULL OR row_number() OVER (
               PARTITION BY trip_id
               ORDER BY received_at DESC, tips DESC, base_passenger_fare DESC, trip_miles DESC,
                        trip_time DESC, pickup_datetime DESC) = 1 AS is_kept
    FROM (FROM trips UNION ALL BY NAME FROM later_trips
          UNION ALL BY NAME FROM fleet UNION ALL BY NAME FROM app)
),
latest AS (
    FROM trip_corrections
    WHERE change_kind IN ('amend', 'void')
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY issued_at DESC, correction_id DESC) = 1
),
amended AS (
    SELECT is_kept, change_kind, pickup_datetime,
           coalesce(if(change_kind = 'amend', c.base_passenger_fare, NULL), r.base_passenger_fare)
               AS fare,
           coalesce(c.trip_miles, r.trip_miles) > 0 AND coalesce(c.trip_time, r.trip_time) > 0
               AND fare >= 0 AS verdict
    FROM records AS r LEFT JOIN latest AS c ON if(is_kept, r.trip_id, NULL) = c.trip_id
)
SELECT CASE WHEN NOT is_kept THEN 'superseded' WHEN change_kind = 'void' THEN 'voided'
            WHEN verdict THEN 'valid' WHEN NOT verdict THEN 'invalid'
            ELSE 'unclassified' END AS fate,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS record_count, sum(fare) AS total_fare
FROM amended
GROUP BY ALL
