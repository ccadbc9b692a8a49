-- revenue_concentration: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), pcw AS (SELECT customer_id, count(DISTINCT sale_id) AS sales, sum(amount) AS revenue, max(sale_date) AS last_purchase FROM w GROUP BY customer_id),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, customer_id) AS pos, count(*) OVER () AS n FROM pcw),
t AS (SELECT unnest([10, 20, 30]) AS top_pct)
SELECT CAST(top_pct AS INTEGER) AS top_pct, CAST(count(r.pos) AS BIGINT) AS customers, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(r.revenue), 0) AS DOUBLE) / NULLIF(CAST((SELECT sum(revenue) FROM pcw) AS DOUBLE), 0) AS revenue_share
FROM t LEFT JOIN r ON r.pos <= ceil(t.top_pct * r.n / 100.0) GROUP BY top_pct
