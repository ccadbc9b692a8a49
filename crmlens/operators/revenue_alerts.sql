WITH lines AS (
  SELECT sale_date, amount, CAST(store_id AS VARCHAR) AS store,
    CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP'
         WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE'
         WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA'
         WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS'
         ELSE 'OUTROS' END AS channel
  FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date <= DATE '2026-05-20'
),
totals AS (
  SELECT 'channel' AS dimension, channel AS value, sale_date, sum(amount) AS revenue FROM lines GROUP BY ALL
  UNION ALL
  SELECT 'store', store, sale_date, sum(amount) FROM lines GROUP BY ALL
),
days AS (
  SELECT dimension, value, CAST(day AS DATE) AS sale_date
  FROM (SELECT DISTINCT dimension, value FROM totals),
    (SELECT unnest(generate_series(DATE '2024-11-06', DATE '2026-05-20', INTERVAL 1 DAY)) AS day)
),
filled AS (
  SELECT dimension, value, sale_date, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue
  FROM days LEFT JOIN totals USING (dimension, value, sale_date)
),
expectations AS (
  SELECT f.dimension, f.value, f.sale_date, any_value(f.revenue) AS revenue, median(CAST(b.revenue AS DOUBLE)) AS expected,
    list(CAST(b.revenue AS DOUBLE)) AS before
  FROM filled f JOIN filled b ON b.dimension = f.dimension AND b.value = f.value
    AND b.sale_date BETWEEN f.sale_date - 56 AND f.sale_date - 7 AND (f.sale_date - b.sale_date) % 7 = 0
  WHERE f.sale_date >= DATE '2025-01-01' GROUP BY ALL
),
spreads AS (
  SELECT dimension, value, sale_date, 1.4826 * median(abs(one - expected)) AS spread
  FROM (SELECT dimension, value, sale_date, expected, unnest(before) AS one FROM expectations) GROUP BY ALL
)
SELECT dimension, value, sale_date, revenue, expected, CAST(spread AS DOUBLE) AS spread
FROM expectations JOIN spreads USING (dimension, value, sale_date)
WHERE CAST(revenue AS DOUBLE) < expected - 3 * spread
