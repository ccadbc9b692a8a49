-- contact_permissions: reference statement over the raw tables.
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
  CASE WHEN length(n) IN (10, 11) AND NOT regexp_full_match(n, '0+') THEN n END AS phone FROM ph2),
dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS registrations,
  row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC, updated_at DESC, record_id DESC) AS rn
  FROM customer_records WHERE customer_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT customer_id, lower(trim(channel)) AS channel, min(event_ts) AS unsubscribed_at FROM campaign_events
  WHERE customer_id IS NOT NULL AND lower(trim(event_type)) = 'unsubscribed' GROUP BY ALL)
SELECT dd.customer_id, ch.channel, CASE WHEN dd.is_anonymized IS DISTINCT FROM false THEN 'anonymized'
    WHEN dd.consent_marketing IS DISTINCT FROM true THEN 'no_consent' WHEN o.unsubscribed_at IS NOT NULL THEN 'unsubscribed'
    WHEN ch.channel = 'email' AND clean.email IS NULL OR ch.channel IN ('sms', 'whatsapp') AND clean.phone IS NULL THEN 'no_contact'
    ELSE 'allowed' END AS status, o.unsubscribed_at
FROM dd JOIN clean ON clean.record_id = dd.record_id CROSS JOIN (VALUES ('email'), ('sms'), ('whatsapp'), ('push')) ch(channel)
LEFT JOIN o ON o.customer_id = dd.customer_id AND o.channel = ch.channel
