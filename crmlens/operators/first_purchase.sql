-- first_purchase: reference statement over the raw tables, default parameters.
WITH valid AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL), fp AS (SELECT customer_id, min(sale_date) AS first_date, CAST(date_trunc('month', min(sale_date)) AS DATE) AS first_month FROM valid GROUP BY customer_id)
SELECT customer_id, first_date, first_month FROM fp
