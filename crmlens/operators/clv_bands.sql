-- clv_bands: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), pcw AS (SELECT customer_id, count(DISTINCT sale_id) AS sales, sum(amount) AS revenue, max(sale_date) AS last_purchase FROM w GROUP BY customer_id), clv AS (SELECT customer_id, CAST(revenue AS DECIMAL(28,2)) AS revenue,
  CASE WHEN (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER () < 0.5 THEN 'baixo'
    WHEN (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER () < 0.8 THEN 'médio'
    WHEN (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER () < 0.95 THEN 'alto' ELSE 'altíssimo' END AS band FROM pcw)
SELECT * FROM clv
