-- audience_list: reference statement over the raw tables, default parameters.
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
  WHEN r_score = 1 AND f_score IN (1, 2) THEN 'lost' END AS segment FROM rfm_s), dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS registrations,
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
names AS (SELECT customer_id, record_id, string_split(trim(regexp_replace(full_name, '\s+', ' ', 'g')), ' ') AS words FROM dd
  WHERE is_anonymized = false)
SELECT rfm.customer_id,
  array_to_string(list_concat([words[1]], list_transform(words[2:], lambda x: substr(x, 1, 1) || '.')), ' ') AS masked_name,
  clean.email, clean.phone, rfm.segment, CAST(CASE WHEN rfm.frequency <> 0 THEN CAST(sign(rfm.monetary) * ((2 * abs(CAST(rfm.monetary * 100 AS HUGEINT)) + rfm.frequency) // (2 * rfm.frequency)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS avg_ticket
FROM rfm JOIN names USING (customer_id) LEFT JOIN clean ON clean.record_id = names.record_id
WHERE rfm.segment IN ('champions', 'loyal')
