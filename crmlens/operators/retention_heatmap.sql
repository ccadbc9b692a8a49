-- retention_heatmap: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id),
cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS activity_month FROM w),
cohorts AS (
  SELECT fp.first_month AS cohort_month, cm.activity_month,
    CAST(12 * (year(cm.activity_month) - year(fp.first_month)) + month(cm.activity_month) - month(fp.first_month) AS INTEGER) AS months_since,
    CAST(count(*) AS BIGINT) AS customers
  FROM fp JOIN cm USING (customer_id) WHERE fp.first_month >= DATE '2025-01-01' GROUP BY 1, 2, 3),
sized AS (SELECT *, max(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS size FROM cohorts WHERE activity_month <= DATE '2026-05-01')
SELECT strftime(cohort_month, '%Y-%m') AS cohort, size AS cohort_size,
  max(customers) FILTER (WHERE months_since = 0) / size * 100 AS m0,
  max(customers) FILTER (WHERE months_since = 1) / size * 100 AS m1,
  max(customers) FILTER (WHERE months_since = 2) / size * 100 AS m2,
  max(customers) FILTER (WHERE months_since = 3) / size * 100 AS m3,
  max(customers) FILTER (WHERE months_since = 4) / size * 100 AS m4,
  max(customers) FILTER (WHERE months_since = 5) / size * 100 AS m5,
  max(customers) FILTER (WHERE months_since = 6) / size * 100 AS m6,
  max(customers) FILTER (WHERE months_since = 7) / size * 100 AS m7,
  max(customers) FILTER (WHERE months_since = 8) / size * 100 AS m8,
  max(customers) FILTER (WHERE months_since = 9) / size * 100 AS m9,
  max(customers) FILTER (WHERE months_since = 10) / size * 100 AS m10,
  max(customers) FILTER (WHERE months_since = 11) / size * 100 AS m11,
  max(customers) FILTER (WHERE months_since = 12) / size * 100 AS m12,
  max(customers) FILTER (WHERE months_since = 13) / size * 100 AS m13,
  max(customers) FILTER (WHERE months_since = 14) / size * 100 AS m14,
  max(customers) FILTER (WHERE months_since = 15) / size * 100 AS m15,
  max(customers) FILTER (WHERE months_since = 16) / size * 100 AS m16
FROM sized GROUP BY cohort_month, size ORDER BY cohort_month
