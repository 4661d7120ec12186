WITH months AS (
    SELECT product, date_trunc('month', report_month)::DATE AS month, count(*) AS reports
    FROM monthly_revenue
    GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('month', month, lead(month) OVER series) - 1 AS gap
    FROM months
    WINDOW series AS (PARTITION BY product ORDER BY month)
)
SELECT product, sum(reports)::BIGINT AS row_count,
       coalesce(sum(reports) FILTER (month IS NULL), 0)::BIGINT AS undated_rows,
       min(month) AS first_month, max(month) AS last_month,
       coalesce(date_diff('month', min(month), max(month)) + 1 - count(month), 0) AS missing_months,
       coalesce(max(gap), 0) AS longest_gap,
       count(month) FILTER (reports > 1) AS repeated_months,
       undated_rows = 0 AND missing_months = 0 AND repeated_months = 0 AS is_regular
FROM gaps
GROUP BY product
