WITH w AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
    CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 1
         WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 2
         WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 8
         WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 16
         ELSE 4 END AS bit
  FROM sale_records
  WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date BETWEEN DATE '2025-01-01' AND DATE '2026-05-20'
),
months AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-05-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
sets AS (
  SELECT chosen, concat_ws('+',
    CASE WHEN chosen & 1 > 0 THEN 'APP' END, CASE WHEN chosen & 2 > 0 THEN 'LOJA FÍSICA' END,
    CASE WHEN chosen & 4 > 0 THEN 'OUTROS' END, CASE WHEN chosen & 8 > 0 THEN 'SITE' END,
    CASE WHEN chosen & 16 > 0 THEN 'TELEVENDAS' END) AS channels
  FROM (SELECT unnest(range(1, 32)) AS chosen)
)
SELECT f.month AS from_month, t.month AS to_month, s.channels, count(DISTINCT w.customer_id) AS customers
FROM months f JOIN months t ON f.month <= t.month CROSS JOIN sets s
LEFT JOIN w ON w.month BETWEEN f.month AND t.month AND w.bit & s.chosen > 0
GROUP BY ALL
