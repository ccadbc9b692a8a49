-- cohort_activity: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id),
cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS activity_month FROM w),
cohorts AS (
  SELECT fp.first_month AS cohort_month, cm.activity_month,
    CAST(12 * (year(cm.activity_month) - year(fp.first_month)) + month(cm.activity_month) - month(fp.first_month) AS INTEGER) AS months_since,
    CAST(count(*) AS BIGINT) AS customers
  FROM fp JOIN cm USING (customer_id) WHERE fp.first_month >= DATE '2025-01-01' GROUP BY 1, 2, 3)
SELECT * FROM cohorts
