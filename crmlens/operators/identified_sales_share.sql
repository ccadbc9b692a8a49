-- identified_sales_share: reference statement over the raw tables, default parameters.
WITH v AS (SELECT * FROM sale_records WHERE record_type = 'V' AND sale_date >= DATE '2025-01-01')
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(count(DISTINCT sale_id) AS BIGINT) AS sales,
  CAST(count(DISTINCT sale_id) FILTER (WHERE customer_id IS NOT NULL) AS BIGINT) AS identified_sales,
  CAST(count(DISTINCT sale_id) FILTER (WHERE customer_id IS NOT NULL) AS DOUBLE) / count(DISTINCT sale_id) AS sales_share,
  CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(sum(amount) FILTER (WHERE customer_id IS NOT NULL), 0) AS DECIMAL(28,2)) AS identified_revenue,
  CASE WHEN sum(amount) <> 0 THEN CAST(coalesce(sum(amount) FILTER (WHERE customer_id IS NOT NULL), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS revenue_share
FROM v GROUP BY 1
