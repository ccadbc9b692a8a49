-- omni_profiles: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
pc AS (
  SELECT customer_id,
    bool_or(coalesce(sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento'), false)) AS st,
    bool_or(coalesce(sale_type IN ('APP', 'APP Tele Entrega', 'SITE', 'SITE Tele Entrega'), false)) AS dg,
    count(DISTINCT sale_id) AS sales, sum(amount) AS revenue
  FROM w GROUP BY customer_id)
SELECT CASE WHEN st AND dg THEN 'Omni (Loja + Digital)' WHEN st THEN 'Somente Loja Física'
  WHEN dg THEN 'Somente Canais Digitais' ELSE 'Outros' END AS profile,
  CAST(count(*) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM pc GROUP BY ALL
