-- acquisition_month_value: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id),
g AS (SELECT fp.first_month AS month, CASE WHEN w.sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN w.sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN w.sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN w.sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel, CAST(count(DISTINCT w.customer_id) AS BIGINT) AS new_customers,
  CAST(sum(w.amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT w.sale_id) AS sales
  FROM fp JOIN w ON w.customer_id = fp.customer_id AND CAST(date_trunc('month', w.sale_date) AS DATE) = fp.first_month
  WHERE fp.first_month >= DATE '2025-01-01' GROUP BY 1, 2)
SELECT month, strftime(month, '%b/%Y') AS period, channel, new_customers, revenue, CAST(CASE WHEN new_customers <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + new_customers) // (2 * new_customers)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS revenue_per_customer,
  CAST(CASE WHEN new_customers <> 0 THEN CAST((200 * CAST(sales AS HUGEINT) + new_customers) // (2 * new_customers) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS frequency FROM g
