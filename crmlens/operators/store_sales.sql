-- store_sales: reference statement over the raw tables, default parameters.
WITH v AS (SELECT * FROM sale_records WHERE record_type = 'V' AND sale_date >= DATE '2025-01-01'),
per AS (SELECT store_id, CAST(count(DISTINCT sale_id) AS BIGINT) AS tickets, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM v GROUP BY store_id)
SELECT per.store_id, s.store_name, s.store_format, s.state, u.region, tickets, customers, revenue, CAST(CASE WHEN tickets <> 0 THEN CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + tickets) // (2 * tickets)) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS avg_ticket
FROM per LEFT JOIN stores s ON s.store_id = per.store_id LEFT JOIN uf_regions u ON u.state = s.state
