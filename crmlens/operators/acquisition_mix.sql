-- acquisition_mix: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id), nbc AS (SELECT fp.first_month AS month, CASE WHEN s.sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN s.sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN s.sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN s.sale_type IN ('Venda Tele Entrega', 'Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel, CAST(count(DISTINCT fp.customer_id) AS BIGINT) AS new_customers
  FROM fp JOIN sale_records s ON s.customer_id = fp.customer_id AND s.sale_date = fp.first_date
  WHERE fp.first_month >= DATE '2025-01-01' GROUP BY 1, 2)
SELECT month, strftime(month, '%b/%y') AS period, channel, new_customers FROM nbc
WHERE month < CAST(date_trunc('month', DATE '2026-05-20') AS DATE) AND channel <> 'OUTROS' ORDER BY month, channel
