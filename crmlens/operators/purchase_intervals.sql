-- purchase_intervals: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id),
days AS (SELECT DISTINCT customer_id, sale_date AS day FROM valid),
seq AS (SELECT customer_id, day, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS rn,
  datediff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM days),
pc AS (SELECT fp.customer_id, fp.first_month AS cohort_month, count(*) AS n_days, max(CASE WHEN rn = 2 THEN gap END) AS to_second,
  sum(gap) AS gaps_sum, count(gap) AS gaps_n
  FROM fp JOIN seq USING (customer_id) WHERE fp.first_month >= DATE '2025-01-01' GROUP BY 1, 2)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE n_days >= 2) AS BIGINT) AS repeat_customers,
  avg(to_second) AS avg_days_to_second,
  CASE WHEN sum(gaps_n) > 0 THEN CAST(sum(gaps_sum) AS DOUBLE) / sum(gaps_n) END AS avg_interval_days
FROM pc GROUP BY cohort_month
