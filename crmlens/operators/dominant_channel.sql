-- dominant_channel: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
pc AS (SELECT customer_id, CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel, sum(amount) AS revenue FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, channel) AS rn,
  sum(revenue) OVER (PARTITION BY customer_id) AS total, count(*) OVER (PARTITION BY customer_id) AS channels FROM pc)
SELECT customer_id, channel AS dominant_channel, CAST(revenue AS DECIMAL(28,2)) AS channel_revenue,
  CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_share, CAST(channels AS BIGINT) AS channels
FROM r WHERE rn = 1
