WITH monthly AS (
    SELECT product, date_trunc('month', report_month)::DATE AS report_month, sum(revenue) AS revenue
    FROM monthly_revenue
    WHERE report_month IS NOT NULL AND revenue IS NOT NULL
    GROUP BY 1, 2
),
rounded AS (SELECT report_month, product, round(revenue, 2) AS revenue FROM monthly)
SELECT *, rank() OVER (PARTITION BY report_month ORDER BY revenue DESC) AS revenue_rank,
       revenue / nullif(round(sum(revenue) OVER (PARTITION BY report_month), 2), 0) * 100
           AS share_pct
FROM rounded
QUALIFY revenue_rank <= 10
