-- standardize_customers: reference statement over the raw tables, default parameters.
WITH std AS (SELECT c.record_id, c.customer_id,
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
  CASE WHEN length(n) IN (10, 11) AND NOT regexp_full_match(n, '0+') THEN n END AS phone FROM ph2)
SELECT * FROM clean
