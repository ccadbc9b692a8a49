-- omni_summary: reference statement over the raw tables, default parameters.
WITH om AS (WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
pc AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
    bool_or(coalesce(sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento'), false)) AS st,
    bool_or(coalesce(sale_type IN ('APP', 'APP Tele Entrega', 'SITE', 'SITE Tele Entrega'), false)) AS dg,
    count(DISTINCT sale_id) AS sales, sum(amount) AS revenue
  FROM w GROUP BY customer_id, month)
SELECT month, CASE WHEN st AND dg THEN 'Omni (Loja + Digital)' WHEN st THEN 'Somente Loja Física'
  WHEN dg THEN 'Somente Canais Digitais' ELSE 'Outros' END AS profile,
  CAST(count(*) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM pc GROUP BY ALL),
w2 AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
period AS (SELECT CAST(date_trunc('month', max(sale_date)) AS DATE) AS p_start, max(sale_date) AS p_end FROM w2),
k AS (SELECT profile, CAST(sum(customers) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM om, period WHERE month BETWEEN p_start AND p_end GROUP BY profile)
SELECT profile, customers, sales, revenue, CASE WHEN customers <> 0 THEN CAST(revenue AS DOUBLE) / customers END AS ltv,
  CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share FROM k
