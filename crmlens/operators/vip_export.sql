-- vip_export: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), vip AS (SELECT customer_id, CAST(count(DISTINCT sale_id) AS BIGINT) AS frequency, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, max(sale_date) AS last_purchase
  FROM w GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT 500)
SELECT customer_id, frequency, revenue, last_purchase, CAST(CASE WHEN frequency <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + frequency) // (2 * frequency)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS avg_ticket, strftime(last_purchase, '%d/%m/%Y') AS last_purchase_label FROM vip
WHERE customer_id NOT IN (SELECT customer_id FROM customer_records WHERE is_anonymized AND customer_id IS NOT NULL)
ORDER BY revenue DESC, customer_id
