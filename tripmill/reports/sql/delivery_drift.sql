WITH cells AS (
    SELECT license_num, is_first,
           unnest(['trip_miles', 'trip_time', 'base_passenger_fare', 'tips', 'driver_pay'])
               AS column_name,
           unnest([trip_miles, trip_time, base_passenger_fare, tips, driver_pay]) AS x
    FROM (SELECT *, true AS is_first FROM trips
          UNION ALL BY NAME
          SELECT *, false AS is_first FROM later_trips)
),
bands AS (
    SELECT license_num, column_name,
           count(*) FILTER (is_first) AS m, count(*) FILTER (NOT is_first) AS n
    FROM cells
    GROUP BY license_num, column_name,
             CASE WHEN isnan(x) THEN 'infinity'::DOUBLE ELSE sign(x) * ceil(ln(1 + abs(x)) * 2) END
),
shares AS (
    SELECT *, (m + 0.5) / sum(m + 0.5) OVER whole AS p, (n + 0.5) / sum(n + 0.5) OVER whole AS q
    FROM bands
    WINDOW whole AS (PARTITION BY license_num, column_name)
)
SELECT license_num, column_name,
       CAST(sum(m) AS BIGINT) AS first_rows, CAST(sum(n) AS BIGINT) AS later_rows,
       CASE WHEN sum(m) > 0 AND sum(n) > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index,
       coalesce(stability_index > 0.1 + 2 * count(*) * (1 / sum(m) + 1 / sum(n)), false)
           AS has_drifted
FROM shares
GROUP BY license_num, column_name
