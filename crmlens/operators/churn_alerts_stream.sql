-- churn_alerts_stream: reference statement over the raw tables, default parameters.
WITH days AS (SELECT DISTINCT customer_id, sale_date FROM sale_records
  WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date <= DATE '2026-05-20'),
spans AS (SELECT *, lead(sale_date) OVER w AS following, sale_date - lag(sale_date) OVER w AS gap FROM days
  WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date)),
quiet AS (SELECT customer_id, CAST(sale_date + wait AS DATE) AS changed_on, status, previous_status, sale_date AS last_purchase
  FROM spans, (VALUES (90, 'at_risk', 'active'), (180, 'churned', 'at_risk')) AS v(wait, status, previous_status)
  WHERE following IS NULL OR following > sale_date + wait)
SELECT customer_id, sale_date AS changed_on, 'active' AS status,
  CASE WHEN gap > 180 THEN 'churned' WHEN gap > 90 THEN 'at_risk' END AS previous_status, sale_date AS last_purchase
FROM spans WHERE gap IS NULL OR gap > 90
UNION ALL SELECT * FROM quiet WHERE changed_on <= DATE '2026-05-20'
