-- period_kpis: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
p AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS period_start, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, CAST(count(DISTINCT sale_id) AS BIGINT) AS sales,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM w GROUP BY 1)
SELECT a.period_start, a.revenue, a.sales, a.customers, CAST(a.revenue AS DOUBLE) / a.sales AS avg_ticket,
  CAST(a.sales AS DOUBLE) / a.customers AS frequency, b.revenue AS revenue_prior, CASE WHEN b.revenue > 0 THEN (CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1) * 100 END AS change_pct
FROM p a LEFT JOIN p b ON b.period_start = CAST(a.period_start - INTERVAL 1 MONTH AS DATE)
