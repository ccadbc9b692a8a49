-- rfm_segments: reference statement over the raw tables, default parameters.
WITH rfm_base AS (SELECT customer_id, CAST(datediff('day', max(sale_date), DATE '2026-05-20') AS INTEGER) AS recency,
    CAST(count(DISTINCT sale_id) AS BIGINT) AS frequency, CAST(sum(amount) AS DECIMAL(28,2)) AS monetary
  FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01' AND sale_date <= DATE '2026-05-20' GROUP BY customer_id),
rfm_s AS (SELECT *, CAST(1 + floor(5 * (rank() OVER (ORDER BY recency DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score FROM rfm_base),
rfm AS (SELECT *, CASE
  WHEN r_score = 5 AND f_score IN (4, 5) THEN 'champions'
  WHEN r_score IN (3, 4) AND f_score IN (4, 5) THEN 'loyal'
  WHEN r_score IN (4, 5) AND f_score IN (2, 3) THEN 'potential loyalist'
  WHEN r_score = 5 AND f_score = 1 THEN 'new customers'
  WHEN r_score = 4 AND f_score = 1 THEN 'promising'
  WHEN r_score = 3 AND f_score = 3 THEN 'need attention'
  WHEN r_score = 3 AND f_score IN (1, 2) THEN 'about to sleep'
  WHEN r_score IN (1, 2) AND f_score IN (3, 4, 5) THEN 'at risk'
  WHEN r_score = 2 AND f_score IN (1, 2) THEN 'hibernating'
  WHEN r_score = 1 AND f_score IN (1, 2) THEN 'lost' END AS segment FROM rfm_s)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, segment FROM rfm
