-- acquisition_kpis: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id), budget AS (SELECT entry_no, CASE WHEN regexp_full_match(month_ref, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(month_ref AS DATE) END AS month, CASE WHEN regexp_full_match(media_cost, '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(media_cost AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS media_cost FROM media_budget WHERE channel IS NULL),
nm AS (SELECT first_month AS month, count(*) AS n FROM fp WHERE first_month >= DATE '2025-01-01' GROUP BY 1),
firstrow AS (SELECT month, media_cost FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY entry_no) AS rn FROM budget WHERE month IS NOT NULL) WHERE rn = 1),
cal AS (SELECT nm.month, (['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(nm.month)] || '/' || strftime(nm.month, '%y')) AS label, firstrow.media_cost FROM nm LEFT JOIN firstrow USING (month) WHERE nm.month >= DATE '2025-10-01'),
lastedit AS (SELECT month_ref AS month, media_cost AS edit_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY month_ref ORDER BY edited_at DESC, edit_id DESC) AS rn FROM budget_edits) WHERE rn = 1),
corr AS (SELECT cal.month, cal.label,
  CAST(CASE WHEN lastedit.month IS NOT NULL THEN CASE WHEN edit_cost < 0 THEN 0 ELSE edit_cost END ELSE cal.media_cost END AS DECIMAL(18,2)) AS media_cost,
  lastedit.month IS NOT NULL AS edited FROM cal LEFT JOIN lastedit USING (month)),
ytd AS (SELECT month, n AS new_customers, sum(n) OVER (PARTITION BY year(month) ORDER BY month) AS new_customers_ytd FROM nm),
cac AS (SELECT ytd.month, (['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(ytd.month)] || '/' || strftime(ytd.month, '%y')) AS period, CAST(ytd.new_customers AS BIGINT) AS new_customers, CAST(ytd.new_customers_ytd AS BIGINT) AS new_customers_ytd,
  corr.media_cost, CASE WHEN ytd.new_customers > 0 THEN CAST(corr.media_cost AS DOUBLE) / ytd.new_customers END AS cac
  FROM ytd LEFT JOIN corr USING (month) WHERE ytd.month >= DATE '2025-09-01' AND ytd.month < CAST(date_trunc('month', DATE '2026-05-20') AS DATE)),
cand AS (SELECT * FROM cac WHERE media_cost IS NOT NULL OR NOT EXISTS (SELECT 1 FROM cac WHERE media_cost IS NOT NULL)),
ranked AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rn FROM cand)
SELECT l.month, l.new_customers, CAST(coalesce(p.new_customers, 0) AS BIGINT) AS new_customers_prior,
  CASE WHEN coalesce(p.new_customers, 0) > 0 THEN (CAST(l.new_customers AS DOUBLE) / CAST(coalesce(p.new_customers, 0) AS DOUBLE) - 1) * 100 ELSE 0.0 END AS change_pct, l.media_cost, l.cac,
  (SELECT arg_max(new_customers_ytd, month) FROM cac) AS new_customers_ytd
FROM ranked l LEFT JOIN ranked p ON p.rn = 2 WHERE l.rn = 1
