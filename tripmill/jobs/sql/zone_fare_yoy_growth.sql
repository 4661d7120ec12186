WITH fares AS (
    SELECT PULocationID AS product, date_trunc('month', pickup_datetime)::DATE AS report_month,
           round(sum(base_passenger_fare), 2) AS revenue
    FROM trips
    WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
      AND PULocationID IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(revenue, 12) OVER (PARTITION BY product ORDER BY report_month)
                  AS prev_year_revenue
    FROM fares
),
growth AS (
    SELECT *, (revenue - prev_year_revenue) / nullif(prev_year_revenue, 0) * 100 AS pct
    FROM compared
    WHERE prev_year_revenue IS NOT NULL
)
-- Rounded through text, so that 1.005 gives 1.01.
SELECT * EXCLUDE (pct),
       coalesce(round(TRY_CAST(pct::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, pct) AS yoy_growth_pct
FROM growth
