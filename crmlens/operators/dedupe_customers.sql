-- dedupe_customers: reference statement over the raw tables, default parameters.
WITH dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS registrations,
  row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC, updated_at DESC, record_id DESC) AS rn
  FROM customer_records WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT customer_id, record_id, full_name, sex, birth_date, state, city, email, phone, is_anonymized, anonymized_on, signup_date,
  consent_marketing, home_store_id, updated_at, CAST(registrations AS BIGINT) AS registrations FROM dd
