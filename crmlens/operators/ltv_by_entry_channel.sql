-- ltv_by_entry_channel: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id), pcw AS (SELECT customer_id, count(DISTINCT sale_id) AS sales, sum(amount) AS revenue, max(sale_date) AS last_purchase FROM w GROUP BY customer_id),
fd AS (SELECT v.customer_id, CASE WHEN v.sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN v.sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN v.sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN v.sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel, sum(v.amount) AS revenue
  FROM valid v JOIN fp ON fp.customer_id = v.customer_id AND v.sale_date = fp.first_date WHERE fp.first_month >= DATE '2025-01-01' GROUP BY 1, 2),
entry AS (SELECT customer_id, channel AS entry_channel FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, channel) AS rn FROM fd) WHERE rn = 1),
g AS (SELECT entry_channel, CAST(count(*) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM entry JOIN pcw USING (customer_id) GROUP BY 1)
SELECT entry_channel, customers, sales, revenue, CAST(CASE WHEN customers <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + customers) // (2 * customers)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS ltv, CAST(CASE WHEN customers <> 0 THEN CAST((200 * CAST(sales AS HUGEINT) + customers) // (2 * customers) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS frequency FROM g
