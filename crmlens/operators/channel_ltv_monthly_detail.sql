-- channel_ltv_monthly_detail: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
mc AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(count(DISTINCT sale_id) AS BIGINT) AS sales, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM w GROUP BY 1, 2)
SELECT month, strftime(month, '%b/%Y') AS period, channel, customers, sales, revenue, CAST(CASE WHEN customers <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + customers) // (2 * customers)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS revenue_per_customer,
  CAST(CASE WHEN customers <> 0 THEN CAST((200 * CAST(sales AS HUGEINT) + customers) // (2 * customers) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS frequency, CAST(CASE WHEN sales <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + sales) // (2 * sales)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS avg_ticket
FROM mc ORDER BY month, channel
