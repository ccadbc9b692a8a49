-- customer_identity: reference statement over the raw tables.
WITH RECURSIVE std AS (SELECT c.record_id, c.customer_id,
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
k AS (SELECT record_id, 'id' AS kind, customer_id AS value FROM clean WHERE customer_id IS NOT NULL
  UNION ALL SELECT record_id, 'email', email FROM clean WHERE email IS NOT NULL
  UNION ALL SELECT record_id, 'phone', phone FROM clean WHERE phone IS NOT NULL),
links AS (SELECT DISTINCT a.record_id AS a, b.record_id AS b FROM k a JOIN k b ON a.kind = b.kind AND a.value = b.value),
reached AS (SELECT record_id, record_id AS source FROM clean
  UNION SELECT links.b, reached.source FROM reached JOIN links ON links.a = reached.record_id WHERE reached.source < links.b),
m AS (SELECT record_id, min(source) AS master_id FROM reached GROUP BY record_id),
g AS (SELECT m.master_id, count(*) AS group_rows, count(DISTINCT c.customer_id) AS group_ids FROM m JOIN customer_records c USING (record_id) GROUP BY m.master_id)
SELECT c.record_id, c.customer_id, m.master_id, g.group_rows, g.group_ids FROM customer_records c JOIN m USING (record_id) JOIN g USING (master_id)
