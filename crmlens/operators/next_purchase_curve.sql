WITH days AS (
  SELECT DISTINCT customer_id, sale_date FROM sale_records
  WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date <= DATE '2026-05-20'
),
waits AS (
  SELECT CAST(date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month,
    lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS next_date, sale_date
  FROM days
),
lengths AS (
  SELECT cohort_month, next_date IS NOT NULL AS ended, coalesce(next_date, DATE '2026-05-20') - sale_date AS days
  FROM waits WHERE cohort_month >= DATE '2025-01-01'
),
steps AS (
  SELECT cohort_month, days, count(*) FILTER (ended) AS purchases,
    sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY days DESC) AS at_risk
  FROM lengths GROUP BY cohort_month, days
)
SELECT cohort_month, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, purchases,
  CAST(product(1 - purchases / at_risk) OVER (PARTITION BY cohort_month ORDER BY days) AS DOUBLE) AS still_waiting
FROM steps WHERE purchases > 0
