WITH monthly AS (
    SELECT product, date_trunc('month', report_month)::DATE AS report_month, sum(revenue) AS revenue
    FROM monthly_revenue
    WHERE report_month IS NOT NULL AND revenue IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.*, earlier.revenue AS prev_year_revenue,
       (this.revenue - earlier.revenue) / nullif(earlier.revenue, 0) * 100 AS yoy_growth_pct
FROM monthly AS this
LEFT JOIN monthly AS earlier
       ON this.product IS NOT DISTINCT FROM earlier.product
      AND this.report_month = earlier.report_month + INTERVAL 12 MONTH
