-- lifecycle_flows: reference statement over the raw tables, default parameters.
WITH days AS (SELECT DISTINCT customer_id, sale_date AS day FROM sale_records
  WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date <= DATE '2026-05-20'),
seq AS (SELECT customer_id, day, lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS prev_day,
  lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day FROM days),
firsts AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month,
  CASE WHEN prev_day IS NULL THEN 'new' WHEN datediff('day', prev_day, day) > 180 THEN 'reactivated' ELSE 'returning' END AS kind
  FROM seq WHERE prev_day IS NULL OR CAST(date_trunc('month', prev_day) AS DATE) < CAST(date_trunc('month', day) AS DATE)),
lapses AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(day + INTERVAL 180 DAY AS DATE)) AS DATE) AS month FROM seq
  WHERE (next_day IS NULL OR datediff('day', day, next_day) > 180) AND CAST(day + INTERVAL 180 DAY AS DATE) <= DATE '2026-05-20'),
months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT m.month,
  CAST((SELECT count(*) FROM firsts f WHERE f.month = m.month AND kind = 'new') AS BIGINT) AS new_customers,
  CAST((SELECT count(*) FROM firsts f WHERE f.month = m.month AND kind = 'returning') AS BIGINT) AS returning_customers,
  CAST((SELECT count(*) FROM firsts f WHERE f.month = m.month AND kind = 'reactivated') AS BIGINT) AS reactivated_customers,
  CAST((SELECT count(DISTINCT customer_id) FROM lapses l WHERE l.month = m.month) AS BIGINT) AS churned_customers
FROM months m
