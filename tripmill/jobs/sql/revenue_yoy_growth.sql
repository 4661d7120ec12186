WITH compared AS (
    SELECT *, lag(revenue, 12) OVER series AS prev_year_revenue
    FROM monthly_revenue
    WINDOW series AS (PARTITION BY product ORDER BY report_month NULLS FIRST, revenue NULLS FIRST)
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
