-- channel_ltv_all_sales: reference statement over the raw tables, default parameters.
WITH ch AS (
  SELECT CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT sale_id) AS BIGINT) AS sales,
    CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
  FROM sale_records WHERE record_type = 'V' AND sale_date >= DATE '2025-01-01' GROUP BY 1)
SELECT channel, customers, sales, revenue, CAST(CASE WHEN customers <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + customers) // (2 * customers)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS ltv, CAST(CASE WHEN customers <> 0 THEN CAST((200 * CAST(sales AS HUGEINT) + customers) // (2 * customers) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS frequency
FROM ch ORDER BY ltv DESC NULLS LAST, channel
