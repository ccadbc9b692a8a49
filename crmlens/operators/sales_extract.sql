-- sales_extract: reference statement over the raw tables, default parameters.
SELECT sale_id, line_no, store_id, customer_id, sale_date, sale_type, category, amount, discount, cost_amount,
  CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel_wide,
  CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel_narrow
FROM sale_records
WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'
