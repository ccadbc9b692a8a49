-- category_breadth: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
pc AS (SELECT customer_id, count(DISTINCT upper(regexp_replace(category, '^\s+|\s+$', '', 'g'))) AS categories, sum(amount) AS revenue
  FROM w GROUP BY customer_id)
SELECT CASE WHEN categories >= 2 THEN 'multi' WHEN categories = 1 THEN 'single' ELSE 'unknown' END AS breadth,
  CAST(count(*) AS BIGINT) AS customers, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, avg(categories) AS avg_categories FROM pc GROUP BY 1
