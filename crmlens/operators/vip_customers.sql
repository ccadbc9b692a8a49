-- vip_customers: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), vip AS (SELECT customer_id, CAST(count(DISTINCT sale_id) AS BIGINT) AS frequency, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, max(sale_date) AS last_purchase
  FROM w GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT 500)
SELECT * FROM vip ORDER BY revenue DESC, customer_id
