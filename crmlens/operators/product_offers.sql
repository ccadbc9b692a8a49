-- product_offers: reference statement over the raw tables, default parameters.
WITH dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS registrations,
  row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC, updated_at DESC, record_id DESC) AS rn
  FROM customer_records WHERE customer_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT DISTINCT customer_id, product_code FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
n AS (SELECT product_code, count(*) AS buyers FROM p GROUP BY product_code HAVING count(*) >= 20),
c AS (SELECT x.product_code AS a, y.product_code AS b, count(*) / any_value(n.buyers) AS confidence
  FROM p x JOIN n ON n.product_code = x.product_code JOIN p y ON y.customer_id = x.customer_id AND y.product_code <> x.product_code GROUP BY x.product_code, y.product_code),
s AS (SELECT p.customer_id, c.b, c.a, c.confidence, row_number() OVER (PARTITION BY p.customer_id, c.b ORDER BY c.confidence DESC, c.a) AS rn
  FROM p JOIN dd ON dd.customer_id = p.customer_id AND NOT dd.is_anonymized AND dd.consent_marketing JOIN c ON c.a = p.product_code),
r AS (SELECT s.*, row_number() OVER (PARTITION BY s.customer_id ORDER BY s.confidence DESC, s.b) AS position
  FROM s ANTI JOIN p ON p.customer_id = s.customer_id AND p.product_code = s.b WHERE s.rn = 1)
SELECT customer_id, CAST(position AS INTEGER) AS position, b AS product_code, confidence AS score, a AS because_of FROM r WHERE position <= 3
