-- customer_data_quality: reference statement over the raw tables, default parameters.
WITH t AS (SELECT count(*) AS r,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> '') AS fill_customer_id, count(*) FILTER (WHERE email IS NOT NULL AND regexp_replace(email, '^\s+|\s+$', '', 'g') <> '') AS fill_email, count(*) FILTER (WHERE phone IS NOT NULL AND regexp_replace(phone, '^\s+|\s+$', '', 'g') <> '') AS fill_phone, count(*) FILTER (WHERE city IS NOT NULL AND regexp_replace(city, '^\s+|\s+$', '', 'g') <> '') AS fill_city,
  count(*) FILTER (WHERE CASE WHEN length(customer_id) = 11 THEN (regexp_full_match(customer_id, '[0-9]{11}') AND NOT regexp_full_match(customer_id, '0{11}|1{11}|2{11}|3{11}|4{11}|5{11}|6{11}|7{11}|8{11}|9{11}') AND ((CAST(substr(customer_id, 1, 1) AS INTEGER) * 10 + CAST(substr(customer_id, 2, 1) AS INTEGER) * 9 + CAST(substr(customer_id, 3, 1) AS INTEGER) * 8 + CAST(substr(customer_id, 4, 1) AS INTEGER) * 7 + CAST(substr(customer_id, 5, 1) AS INTEGER) * 6 + CAST(substr(customer_id, 6, 1) AS INTEGER) * 5 + CAST(substr(customer_id, 7, 1) AS INTEGER) * 4 + CAST(substr(customer_id, 8, 1) AS INTEGER) * 3 + CAST(substr(customer_id, 9, 1) AS INTEGER) * 2) * 10 % 11) % 10 = CAST(substr(customer_id, 10, 1) AS INTEGER) AND ((CAST(substr(customer_id, 1, 1) AS INTEGER) * 11 + CAST(substr(customer_id, 2, 1) AS INTEGER) * 10 + CAST(substr(customer_id, 3, 1) AS INTEGER) * 9 + CAST(substr(customer_id, 4, 1) AS INTEGER) * 8 + CAST(substr(customer_id, 5, 1) AS INTEGER) * 7 + CAST(substr(customer_id, 6, 1) AS INTEGER) * 6 + CAST(substr(customer_id, 7, 1) AS INTEGER) * 5 + CAST(substr(customer_id, 8, 1) AS INTEGER) * 4 + CAST(substr(customer_id, 9, 1) AS INTEGER) * 3 + CAST(substr(customer_id, 10, 1) AS INTEGER) * 2) * 10 % 11) % 10 = CAST(substr(customer_id, 11, 1) AS INTEGER)) WHEN length(customer_id) = 14 THEN (regexp_full_match(customer_id, '[0-9]{14}') AND NOT regexp_full_match(customer_id, '0{14}|1{14}|2{14}|3{14}|4{14}|5{14}|6{14}|7{14}|8{14}|9{14}') AND ((CAST(substr(customer_id, 1, 1) AS INTEGER) * 5 + CAST(substr(customer_id, 2, 1) AS INTEGER) * 4 + CAST(substr(customer_id, 3, 1) AS INTEGER) * 3 + CAST(substr(customer_id, 4, 1) AS INTEGER) * 2 + CAST(substr(customer_id, 5, 1) AS INTEGER) * 9 + CAST(substr(customer_id, 6, 1) AS INTEGER) * 8 + CAST(substr(customer_id, 7, 1) AS INTEGER) * 7 + CAST(substr(customer_id, 8, 1) AS INTEGER) * 6 + CAST(substr(customer_id, 9, 1) AS INTEGER) * 5 + CAST(substr(customer_id, 10, 1) AS INTEGER) * 4 + CAST(substr(customer_id, 11, 1) AS INTEGER) * 3 + CAST(substr(customer_id, 12, 1) AS INTEGER) * 2) * 10 % 11) % 10 = CAST(substr(customer_id, 13, 1) AS INTEGER) AND ((CAST(substr(customer_id, 1, 1) AS INTEGER) * 6 + CAST(substr(customer_id, 2, 1) AS INTEGER) * 5 + CAST(substr(customer_id, 3, 1) AS INTEGER) * 4 + CAST(substr(customer_id, 4, 1) AS INTEGER) * 3 + CAST(substr(customer_id, 5, 1) AS INTEGER) * 2 + CAST(substr(customer_id, 6, 1) AS INTEGER) * 9 + CAST(substr(customer_id, 7, 1) AS INTEGER) * 8 + CAST(substr(customer_id, 8, 1) AS INTEGER) * 7 + CAST(substr(customer_id, 9, 1) AS INTEGER) * 6 + CAST(substr(customer_id, 10, 1) AS INTEGER) * 5 + CAST(substr(customer_id, 11, 1) AS INTEGER) * 4 + CAST(substr(customer_id, 12, 1) AS INTEGER) * 3 + CAST(substr(customer_id, 13, 1) AS INTEGER) * 2) * 10 % 11) % 10 = CAST(substr(customer_id, 14, 1) AS INTEGER)) ELSE false END) AS valid_id,
  count(*) FILTER (WHERE consent_marketing) AS consent FROM customer_records),
ids AS (SELECT customer_id, count(*) AS n FROM customer_records WHERE customer_id IS NOT NULL GROUP BY 1),
m AS (SELECT 'fill_customer_id' AS measure, fill_customer_id AS numerator, r AS denominator FROM t
  UNION ALL SELECT 'fill_email', fill_email, r FROM t UNION ALL SELECT 'fill_phone', fill_phone, r FROM t
  UNION ALL SELECT 'fill_city', fill_city, r FROM t UNION ALL SELECT 'valid_id', valid_id, r FROM t
  UNION ALL SELECT 'consent', consent, r FROM t
  UNION ALL SELECT 'duplicate_id', coalesce(sum(n) FILTER (WHERE n > 1), 0), coalesce(sum(n), 0) FROM ids)
SELECT measure, CAST(numerator AS BIGINT) AS numerator, CAST(denominator AS BIGINT) AS denominator,
  CASE WHEN denominator <> 0 THEN CAST(numerator AS DOUBLE) / denominator END AS rate FROM m
