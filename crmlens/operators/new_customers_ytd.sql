-- new_customers_ytd: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id),
nm AS (SELECT first_month AS month, CAST(count(*) AS BIGINT) AS new_customers FROM fp WHERE first_month >= DATE '2025-01-01' GROUP BY 1),
ytd AS (SELECT month, strftime(month, '%b/%Y') AS period, new_customers,
  CAST(sum(new_customers) OVER (PARTITION BY year(month) ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS new_customers_ytd FROM nm)
SELECT * FROM ytd ORDER BY month
