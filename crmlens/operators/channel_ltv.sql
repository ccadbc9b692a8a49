-- channel_ltv: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
pc AS (SELECT customer_id, CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel, count(DISTINCT sale_id) AS sales, sum(amount) AS revenue
  FROM w GROUP BY ALL),
ch AS (SELECT channel, CAST(count(*) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM pc GROUP BY channel)
SELECT channel, customers, sales, revenue, CAST(CASE WHEN customers <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + customers) // (2 * customers)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS ltv, CAST(CASE WHEN customers <> 0 THEN CAST((200 * CAST(sales AS HUGEINT) + customers) // (2 * customers) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS frequency, CAST(CASE WHEN sales <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + sales) // (2 * sales)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS avg_ticket FROM ch
