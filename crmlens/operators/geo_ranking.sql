-- geo_ranking: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), pcw AS (SELECT customer_id, count(DISTINCT sale_id) AS sales, sum(amount) AS revenue, max(sale_date) AS last_purchase FROM w GROUP BY customer_id), dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS registrations,
  row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC, updated_at DESC, record_id DESC) AS rn
  FROM customer_records WHERE customer_id IS NOT NULL) WHERE rn = 1), std AS (SELECT c.record_id, c.customer_id,
  CASE WHEN upper(regexp_replace(c.sex, '^\s+|\s+$', '', 'g')) IN ('F', 'M') THEN upper(regexp_replace(c.sex, '^\s+|\s+$', '', 'g')) END AS sex,
  coalesce(u1.state, u2.state) AS state,
  nullif(trim(regexp_replace(upper(strip_accents(c.city)), '\s+', ' ', 'g')), '') AS city,
  CASE WHEN regexp_full_match(lower(regexp_replace(c.email, '^\s+|\s+$', '', 'g')), '[^@]+@[^@]+')
    THEN lower(regexp_replace(c.email, '^\s+|\s+$', '', 'g')) END AS email,
  c.phone AS raw_phone
  FROM customer_records c
  LEFT JOIN uf_regions u1 ON u1.state = upper(regexp_replace(c.state, '^\s+|\s+$', '', 'g'))
  LEFT JOIN uf_regions u2 ON upper(strip_accents(u2.state_name)) = upper(strip_accents(regexp_replace(c.state, '^\s+|\s+$', '', 'g')))),
ph AS (SELECT *, regexp_replace(raw_phone, '[^0-9]', '', 'g') AS d FROM std),
ph2 AS (SELECT *, CASE WHEN length(d) IN (12, 13) AND starts_with(d, '55') THEN substr(d, 3) ELSE d END AS n FROM ph),
clean AS (SELECT record_id, customer_id, sex, state, city, email,
  CASE WHEN length(n) IN (10, 11) AND NOT regexp_full_match(n, '0+') THEN n END AS phone FROM ph2),
place AS (SELECT dd.customer_id, clean.state AS location FROM dd JOIN clean ON clean.record_id = dd.record_id),
g AS (SELECT location, CAST(count(*) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM pcw JOIN place USING (customer_id) WHERE location IS NOT NULL GROUP BY location)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, location) AS INTEGER) AS position, location, customers, sales, revenue,
  CAST(CASE WHEN sales <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + sales) // (2 * sales)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS avg_ticket FROM g ORDER BY revenue DESC, location LIMIT 10
