-- campaign_attribution: reference statement over the raw tables, default parameters.
WITH ev AS (SELECT DISTINCT event_id, campaign_id, customer_id, event_ts, lower(trim(event_type, E' \t\n\r')) AS kind FROM campaign_events),
sent AS (SELECT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ev WHERE kind = 'sent' AND customer_id IS NOT NULL),
bought AS (SELECT customer_id, sale_date, sum(amount) AS revenue, lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS previous
  FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL GROUP BY customer_id, sale_date),
credited AS (SELECT b.*, s.campaign_id FROM bought b JOIN sent s ON s.customer_id = b.customer_id AND b.sale_date - s.day BETWEEN 1 AND 7
  QUALIFY row_number() OVER (PARTITION BY b.customer_id, b.sale_date ORDER BY s.event_ts DESC, s.event_id DESC) = 1)
SELECT c.campaign_id, (SELECT count(DISTINCT customer_id) FROM sent s WHERE s.campaign_id = c.campaign_id) AS reached,
  count(DISTINCT d.customer_id) AS buyers, count(d.customer_id) AS purchase_days, CAST(coalesce(sum(d.revenue), 0) AS DECIMAL(28,2)) AS revenue,
  count(DISTINCT d.customer_id) FILTER (WHERE d.sale_date - d.previous > 180) AS reactivated_customers
FROM (SELECT DISTINCT campaign_id FROM ev) c LEFT JOIN credited d USING (campaign_id) GROUP BY c.campaign_id
