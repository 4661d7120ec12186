WITH latest AS (
    SELECT *
    FROM trip_corrections
    WHERE change_kind IN ('amend', 'void')
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
),
compared AS (
    SELECT CAST(t.pickup_datetime AS DATE) AS trip_date, c.change_kind,
           t.base_passenger_fare AS old_fare, t.driver_pay AS old_pay,
           t.trip_miles > 0 AND t.trip_time > 0 AND old_fare >= 0 AS counted_before,
           coalesce(c.base_passenger_fare, old_fare) AS new_fare,
           coalesce(c.driver_pay, old_pay) AS new_pay,
           c.change_kind IS DISTINCT FROM 'void' AND coalesce(c.trip_miles, t.trip_miles) > 0
               AND coalesce(c.trip_time, t.trip_time) > 0 AND new_fare >= 0 AS counted_now
    FROM trips AS t LEFT JOIN latest AS c USING (trip_id)
)
SELECT trip_date, count(change_kind) AS corrected_trips,
       count(*) FILTER (counted_before) AS reported_trips,
       count(*) FILTER (counted_now) AS restated_trips,
       sum(old_fare) FILTER (counted_before) AS reported_fare,
       sum(new_fare) FILTER (counted_now) AS restated_fare,
       sum(old_pay) FILTER (counted_before) AS reported_pay,
       sum(new_pay) FILTER (counted_now) AS restated_pay
FROM compared
GROUP BY trip_date
HAVING count(change_kind) > 0
