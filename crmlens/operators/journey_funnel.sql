-- journey_funnel: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), pcw AS (SELECT customer_id, count(DISTINCT sale_id) AS sales, sum(amount) AS revenue, max(sale_date) AS last_purchase FROM w GROUP BY customer_id),
reg AS (SELECT DISTINCT customer_id FROM customer_records WHERE customer_id IS NOT NULL),
c AS (SELECT
  (SELECT count(*) FROM reg) AS registered,
  (SELECT count(*) FROM reg WHERE customer_id IN (SELECT customer_id FROM sale_records WHERE customer_id IS NOT NULL)) AS identified,
  (SELECT count(*) FROM reg JOIN pcw USING (customer_id)) AS bought,
  (SELECT count(*) FROM reg JOIN pcw USING (customer_id) WHERE sales >= 2) AS bought_again,
  (SELECT count(*) FROM reg JOIN pcw USING (customer_id) WHERE sales >= 5) AS loyal),
s AS (SELECT 1 AS stage_order, 'registered' AS stage, registered AS customers, registered AS base FROM c
  UNION ALL SELECT 2, 'identified', identified, registered FROM c UNION ALL SELECT 3, 'bought', bought, registered FROM c
  UNION ALL SELECT 4, 'bought_again', bought_again, registered FROM c UNION ALL SELECT 5, 'loyal', loyal, registered FROM c)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(customers AS BIGINT) AS customers,
  CASE WHEN base <> 0 THEN CAST(customers AS DOUBLE) / base END AS share FROM s
