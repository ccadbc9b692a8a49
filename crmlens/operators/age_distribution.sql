-- age_distribution: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), elig AS (SELECT * FROM customer_records WHERE birth_date IS NOT NULL AND is_anonymized = false),
cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS activity_month FROM w),
demo AS (SELECT cm.activity_month, e.sex, CAST(year(DATE '2026-05-20') - year(birth_date) AS INTEGER) AS age, e.state, CAST(count(*) AS BIGINT) AS customers
  FROM cm JOIN elig e USING (customer_id) GROUP BY ALL), period AS (SELECT CAST(date_trunc('month', max(sale_date)) AS DATE) AS p_start, max(sale_date) AS p_end FROM w)
SELECT age, CAST(sum(customers) AS BIGINT) AS customers FROM demo, period
WHERE activity_month BETWEEN p_start AND p_end AND age BETWEEN 18 AND 100 GROUP BY age ORDER BY age
