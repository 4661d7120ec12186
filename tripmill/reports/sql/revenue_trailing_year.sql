WITH monthly AS (
    SELECT product, date_trunc('month', report_month)::DATE AS report_month, sum(revenue) AS revenue
    FROM monthly_revenue
    WHERE report_month IS NOT NULL AND revenue IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.product, this.report_month, any_value(this.revenue) AS revenue,
       sum(other.revenue) AS trailing_revenue, count(*) AS months_present,
       sum(other.revenue) FILTER (year(other.report_month) = year(this.report_month))
           AS year_to_date
FROM monthly AS this
JOIN monthly AS other
  ON this.product IS NOT DISTINCT FROM other.product
 AND date_diff('month', other.report_month, this.report_month) BETWEEN 0 AND 11
GROUP BY 1, 2
