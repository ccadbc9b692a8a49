-- churn_status: reference statement over the raw tables, default parameters.
WITH facts AS (SELECT customer_id, min(sale_date) AS first_purchase, max(sale_date) AS last_purchase,
  CAST(count(DISTINCT sale_id) AS BIGINT) AS sales, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, CAST(count(DISTINCT sale_date) AS BIGINT) AS purchase_days,
  CAST(count(DISTINCT CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END) AS BIGINT) AS channels,
  bool_or(coalesce(sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento'), false)) AS store_buyer, bool_or(coalesce(sale_type IN ('APP', 'APP Tele Entrega', 'SITE', 'SITE Tele Entrega'), false)) AS digital_buyer
  FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date <= DATE '2026-05-20' GROUP BY customer_id), churn AS (SELECT customer_id, last_purchase, CAST(datediff('day', last_purchase, DATE '2026-05-20') AS INTEGER) AS days_since,
  CASE WHEN datediff('day', last_purchase, DATE '2026-05-20') >= 180 THEN 'churned' WHEN datediff('day', last_purchase, DATE '2026-05-20') >= 90 THEN 'at_risk'
  ELSE 'active' END AS status FROM facts)
SELECT * FROM churn
