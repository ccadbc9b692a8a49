-- demographics: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), elig AS (SELECT * FROM customer_records WHERE birth_date IS NOT NULL AND is_anonymized = false)
SELECT sex, CAST(year(DATE '2026-05-20') - year(birth_date) AS INTEGER) AS age, state, CAST(count(*) AS BIGINT) AS customers
FROM elig WHERE customer_id IN (SELECT customer_id FROM w) GROUP BY ALL
