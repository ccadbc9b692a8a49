-- sales_incremental_merge: reference statement over the raw tables, default parameters.
SELECT DISTINCT sale_id, line_no, store_id, customer_id, sale_date, record_type, sale_type, category, product_code,
  amount, discount, cost_amount, loaded_at FROM sale_records
