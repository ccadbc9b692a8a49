-- quality_customers: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), pcw AS (SELECT customer_id, count(DISTINCT sale_id) AS sales, sum(amount) AS revenue, max(sale_date) AS last_purchase FROM w GROUP BY customer_id), clv AS (SELECT customer_id, CAST(revenue AS DECIMAL(28,2)) AS revenue,
  CASE WHEN (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER () < 0.5 THEN 'baixo'
    WHEN (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER () < 0.8 THEN 'médio'
    WHEN (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER () < 0.95 THEN 'alto' ELSE 'altíssimo' END AS band FROM pcw), dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS registrations,
  row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC, updated_at DESC, record_id DESC) AS rn
  FROM customer_records WHERE customer_id IS NOT NULL) WHERE rn = 1), facts AS (SELECT customer_id, min(sale_date) AS first_purchase, max(sale_date) AS last_purchase,
  CAST(count(DISTINCT sale_id) AS BIGINT) AS sales, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, CAST(count(DISTINCT sale_date) AS BIGINT) AS purchase_days,
  CAST(count(DISTINCT CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END) AS BIGINT) AS channels,
  bool_or(coalesce(sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento'), false)) AS store_buyer, bool_or(coalesce(sale_type IN ('APP', 'APP Tele Entrega', 'SITE', 'SITE Tele Entrega'), false)) AS digital_buyer
  FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date <= DATE '2026-05-20' GROUP BY customer_id), churn AS (SELECT customer_id, last_purchase, CAST(datediff('day', last_purchase, DATE '2026-05-20') AS INTEGER) AS days_since,
  CASE WHEN datediff('day', last_purchase, DATE '2026-05-20') >= 180 THEN 'churned' WHEN datediff('day', last_purchase, DATE '2026-05-20') >= 90 THEN 'at_risk'
  ELSE 'active' END AS status FROM facts),
promo AS (SELECT customer_id, CAST(sum(CASE WHEN coalesce(discount, 0) > 0 THEN amount ELSE 0 END) AS DOUBLE) / NULLIF(CAST(sum(amount) AS DOUBLE), 0) AS promo_share
  FROM w GROUP BY customer_id)
SELECT clv.customer_id, clv.revenue, clv.band, CAST(pcw.sales AS BIGINT) AS sales, promo.promo_share, churn.last_purchase
FROM clv JOIN pcw USING (customer_id) JOIN promo USING (customer_id) JOIN churn USING (customer_id)
WHERE clv.band IN ('alto', 'altíssimo') AND pcw.sales >= 5 AND promo.promo_share IS NOT NULL AND promo.promo_share < 0.3
  AND churn.status = 'active'
  AND clv.customer_id IN (SELECT customer_id FROM dd WHERE consent_marketing AND is_anonymized = false)
