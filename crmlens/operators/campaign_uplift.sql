WITH sent AS (
  SELECT DISTINCT campaign_id, customer_id, CAST(event_ts AS DATE) AS day FROM campaign_events
  WHERE lower(trim(event_type, E' \t\n\r')) = 'sent'
),
campaigns AS (SELECT campaign_id, min(day) AS start FROM sent GROUP BY campaign_id),
lines AS (
  SELECT DISTINCT customer_id, sale_date AS day FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL
),
customers AS (
  SELECT c.campaign_id, l.customer_id,
    c.start - 31 - max(l.day) FILTER (l.day <= c.start - 31) AS since,
    coalesce(bool_or(l.day BETWEEN c.start AND c.start + 29), false)::INT
      - coalesce(bool_or(l.day BETWEEN c.start - 30 AND c.start - 1), false)::INT AS change
  FROM campaigns c CROSS JOIN lines l GROUP BY c.campaign_id, c.start, l.customer_id
),
sides AS (
  SELECT u.campaign_id, u.change,
    CASE WHEN since >= 180 THEN 'churned' WHEN since >= 90 THEN 'at_risk' ELSE 'active' END AS segment,
    EXISTS (SELECT 1 FROM sent s WHERE s.campaign_id = u.campaign_id AND s.customer_id = u.customer_id
      AND s.day BETWEEN c.start AND c.start + 29) AS treated,
    EXISTS (SELECT 1 FROM sent s WHERE s.customer_id = u.customer_id AND s.day BETWEEN c.start AND c.start + 29) AS messaged
  FROM customers u JOIN campaigns c USING (campaign_id) WHERE since IS NOT NULL
),
segments AS (
  SELECT campaign_id, segment, count(*) FILTER (treated) AS t, count(*) FILTER (NOT messaged) AS c,
    avg(change) FILTER (treated) AS t_mean, avg(change) FILTER (NOT messaged) AS c_mean,
    var_pop(change) FILTER (treated) AS v, var_pop(change) FILTER (NOT messaged) AS u
  FROM sides GROUP BY campaign_id, segment HAVING t > 0 AND c > 0
),
found AS (
  SELECT campaign_id, sum(t) AS treated, sum(c) AS controls, sum(t * t_mean) / sum(t) AS treated_change,
    sum(t * c_mean) / sum(t) AS expected_change, sqrt(sum(t * t * (v / t + u / c))) / sum(t) AS std_error
  FROM segments GROUP BY campaign_id
)
SELECT campaign_id, CAST(coalesce(treated, 0) AS BIGINT) AS treated, CAST(coalesce(controls, 0) AS BIGINT) AS controls,
  treated_change, expected_change, treated_change - expected_change AS uplift, std_error
FROM campaigns LEFT JOIN found USING (campaign_id)
