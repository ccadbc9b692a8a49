-- segment_kpis: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
x AS (SELECT w.*, CASE WHEN w.sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN w.sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN w.sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN w.sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel, s.state AS store_state FROM w LEFT JOIN stores s ON s.store_id = w.store_id),
g AS (SELECT CASE WHEN GROUPING(channel) = 0 THEN 'channel' WHEN GROUPING(category) = 0 THEN 'category'
    WHEN GROUPING(store_state) = 0 THEN 'store_state' ELSE 'total' END AS dimension,
  CASE WHEN GROUPING(channel) = 0 THEN channel WHEN GROUPING(category) = 0 THEN category
    WHEN GROUPING(store_state) = 0 THEN store_state END AS value,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT sale_id) AS BIGINT) AS sales, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
  FROM x GROUP BY GROUPING SETS ((channel), (category), (store_state), ()))
SELECT dimension, value, customers, sales, revenue, CAST(CASE WHEN sales <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + sales) // (2 * sales)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS avg_ticket, CAST(CASE WHEN customers <> 0 THEN CAST((200 * CAST(sales AS HUGEINT) + customers) // (2 * customers) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS frequency,
  CAST(CASE WHEN customers <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + customers) // (2 * customers)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS ltv FROM g
