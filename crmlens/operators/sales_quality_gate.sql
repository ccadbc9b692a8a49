-- sales_quality_gate: reference statement over the raw tables, default parameters.
WITH ids AS (SELECT DISTINCT customer_id AS id FROM sale_records WHERE customer_id IS NOT NULL),
digits AS (SELECT id, CASE WHEN regexp_full_match(id, '[0-9]{11}|[0-9]{14}') AND length(replace(id, id[1], '')) > 0
  THEN list_transform(range(1, length(id) + 1), lambda i: CAST(id[i] AS INTEGER)) END AS d FROM ids),
weights AS (SELECT id, d, CASE WHEN len(d) = 11 THEN [11, 10, 9, 8, 7, 6, 5, 4, 3, 2] ELSE [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2] END AS w FROM digits),
valid AS (SELECT id, coalesce(list_dot_product(CAST(d[:len(d) - 2] AS DOUBLE[]), CAST(w[2:] AS DOUBLE[])) * 10 % 11 % 10 = d[len(d) - 1]
  AND list_dot_product(CAST(d[:len(d) - 1] AS DOUBLE[]), CAST(w AS DOUBLE[])) * 10 % 11 % 10 = d[len(d)], false) AS ok FROM weights),
lines AS (SELECT s.amount, row_number() OVER (PARTITION BY s.store_id, s.sale_id, s.line_no) > 1 AS repeated_line, t.store_id IS NULL AS unknown_store,
  coalesce(s.sale_date < t.opened_on, false) OR coalesce(s.sale_date > t.closed_on, false) AS store_not_open,
  coalesce(s.record_type NOT IN ('V', 'D', 'R', 'C'), true) AS unknown_record_type, coalesce(NOT v.ok, false) AS invalid_customer_id
  FROM sale_records s LEFT JOIN stores t ON t.store_id = s.store_id LEFT JOIN valid v ON v.id = s.customer_id),
judged AS (SELECT *, repeated_line OR unknown_store OR store_not_open OR unknown_record_type OR invalid_customer_id AS quarantined,
  NOT quarantined AS accepted, true AS total FROM lines),
long AS (UNPIVOT judged ON repeated_line, unknown_store, store_not_open, unknown_record_type, invalid_customer_id, quarantined, accepted, total
  INTO NAME outcome VALUE holds)
SELECT outcome, count(*) FILTER (WHERE holds) AS lines, CAST(coalesce(sum(amount) FILTER (WHERE holds), 0) AS DECIMAL(28,2)) AS amount FROM long GROUP BY outcome
