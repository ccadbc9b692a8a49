-- customer_months: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01')
SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS activity_month FROM w
