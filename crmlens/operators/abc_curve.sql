-- abc_curve: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'),
m AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS measure_value FROM w GROUP BY customer_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY measure_value DESC, customer_id) AS BIGINT) AS position,
  sum(measure_value) OVER (ORDER BY measure_value DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
  sum(measure_value) OVER () AS total FROM m)
SELECT customer_id, measure_value, position, CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
  CASE WHEN measure_value <= 0 THEN 'C'
    WHEN CAST(running - measure_value AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
    WHEN CAST(running - measure_value AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM r
