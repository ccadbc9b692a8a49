-- privacy_erasure: reference statement over the raw tables.
WITH erased AS (SELECT DISTINCT regexp_replace(customer_id, '[^0-9]', '', 'g') AS id FROM customer_records
  WHERE is_anonymized AND regexp_replace(customer_id, '[^0-9]', '', 'g') <> ''),
owners AS (SELECT 'customer_records' AS table_name, customer_id, coalesce(is_anonymized, false) AS flagged FROM customer_records
  UNION ALL SELECT 'sale_records', customer_id, false FROM sale_records
  UNION ALL SELECT 'campaign_events', customer_id, false FROM campaign_events)
SELECT table_name, count(*) AS row_count,
  count(*) FILTER (flagged OR coalesce(regexp_replace(customer_id, '[^0-9]', '', 'g') IN (SELECT id FROM erased), false)) AS erased_rows
FROM owners GROUP BY table_name
