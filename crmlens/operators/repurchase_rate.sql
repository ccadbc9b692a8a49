-- repurchase_rate: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), pcw AS (SELECT customer_id, count(DISTINCT sale_id) AS sales, sum(amount) AS revenue, max(sale_date) AS last_purchase FROM w GROUP BY customer_id),
b AS (SELECT CASE WHEN sales >= 5 THEN 'recurring' WHEN sales >= 2 THEN 'occasional' ELSE 'one-timer' END AS band, CAST(count(*) AS BIGINT) AS customers
  FROM pcw GROUP BY 1)
SELECT band, customers, CAST(customers AS DOUBLE) / sum(customers) OVER () AS share FROM b
