-- net_revenue: reference statement over the raw tables, default parameters.
WITH g AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
  CAST(coalesce(sum(amount) FILTER (WHERE record_type = 'V'), 0) AS DECIMAL(28,2)) AS gross_revenue,
  CAST(coalesce(sum(amount) FILTER (WHERE record_type = 'D'), 0) AS DECIMAL(28,2)) AS returns
  FROM sale_records WHERE sale_date >= DATE '2025-01-01' GROUP BY 1)
SELECT month, gross_revenue, returns, CAST(gross_revenue - returns AS DECIMAL(28,2)) AS net_revenue,
  CASE WHEN gross_revenue > 0 THEN CAST(returns AS DOUBLE) / CAST(gross_revenue AS DOUBLE) END AS return_rate FROM g
