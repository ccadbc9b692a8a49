-- daily_channel_sales: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), daily AS (
  SELECT sale_date, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
    CAST(day(sale_date) AS INTEGER) AS day, channel,
    CAST(count(DISTINCT sale_id) AS BIGINT) AS sales, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT *, CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel FROM w) GROUP BY sale_date, channel)
SELECT * FROM daily
