SELECT unnest(['csv', 'json', 'orc', 'parquet']) AS sink_format,
       count(*) AS row_count, count(DISTINCT trip_id) AS distinct_trips,
       date_trunc('second', max(pickup_datetime)) AS last_pickup,
       sum(base_passenger_fare) AS total_fare,
       coalesce(sum(length(regexp_replace(dispatch_note, '[\x00-\x20]', '', 'g'))), 0)::BIGINT
           AS note_chars
FROM trips
