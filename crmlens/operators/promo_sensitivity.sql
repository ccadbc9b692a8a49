-- promo_sensitivity: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01')
SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(CASE WHEN coalesce(discount, 0) > 0 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS discounted_revenue,
  CASE WHEN sum(amount) <> 0 THEN CAST(sum(CASE WHEN coalesce(discount, 0) > 0 THEN amount ELSE 0 END) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS promo_share,
  CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE coalesce(discount, 0) > 0) AS BIGINT) AS discounted_lines
FROM w GROUP BY customer_id
