SELECT *, lag(revenue, 12) OVER series AS prev_year_revenue
FROM monthly_revenue
WINDOW series AS (PARTITION BY product ORDER BY report_month NULLS FIRST, revenue NULLS FIRST)
