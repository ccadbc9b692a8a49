-- cohort_payback: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id), budget AS (SELECT entry_no, CASE WHEN regexp_full_match(month_ref, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(month_ref AS DATE) END AS month, CASE WHEN regexp_full_match(media_cost, '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(media_cost AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS media_cost FROM media_budget WHERE channel IS NULL),
nm AS (SELECT first_month AS month, count(*) AS n FROM fp WHERE first_month >= DATE '2025-01-01' GROUP BY 1),
firstrow AS (SELECT month, media_cost FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY entry_no) AS rn FROM budget WHERE month IS NOT NULL) WHERE rn = 1),
cal AS (SELECT nm.month, (['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(nm.month)] || '/' || strftime(nm.month, '%y')) AS label, firstrow.media_cost FROM nm LEFT JOIN firstrow USING (month) WHERE nm.month >= DATE '2025-10-01'),
lastedit AS (SELECT month_ref AS month, media_cost AS edit_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY month_ref ORDER BY edited_at DESC, edit_id DESC) AS rn FROM budget_edits) WHERE rn = 1),
corr AS (SELECT cal.month, cal.label,
  CAST(CASE WHEN lastedit.month IS NOT NULL THEN CASE WHEN edit_cost < 0 THEN 0 ELSE edit_cost END ELSE cal.media_cost END AS DECIMAL(18,2)) AS media_cost,
  lastedit.month IS NOT NULL AS edited FROM cal LEFT JOIN lastedit USING (month)),
lines AS (SELECT first_month, CAST(date_trunc('month', sale_date) AS DATE) AS month, amount, amount - cost_amount AS margin FROM valid JOIN fp USING (customer_id) WHERE sale_date >= DATE '2025-01-01'),
sizes AS (SELECT first_month, count(*) AS customers FROM fp WHERE first_month BETWEEN DATE '2025-01-01' AND DATE '2026-04-30' GROUP BY 1),
grid AS (SELECT first_month, customers, CAST(unnest(generate_series(first_month, DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes)
SELECT g.first_month AS cohort_month, CAST(datediff('month', g.first_month, g.month) AS INTEGER) AS months_since, g.customers,
  CAST(sum(l.amount) AS DECIMAL(28,2)) AS revenue, CAST(CAST(sign(sum(l.amount)) * ((2 * abs(CAST(sum(l.amount) * 100 AS HUGEINT)) + g.customers) // (2 * g.customers)) AS DOUBLE) / 100 AS DECIMAL(18,2)) AS revenue_per_customer,
  CAST(coalesce(sum(l.margin), 0) AS DECIMAL(28,2)) AS margin, c.media_cost, coalesce(sum(l.margin), 0) >= c.media_cost AS paid_back
FROM grid g LEFT JOIN lines l ON l.first_month = g.first_month AND l.month <= g.month LEFT JOIN corr c ON c.month = g.first_month
GROUP BY g.first_month, g.month, g.customers, c.media_cost
