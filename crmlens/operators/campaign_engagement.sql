-- campaign_engagement: reference statement over the raw tables, default parameters.
WITH e AS (SELECT DISTINCT event_id, campaign_id, customer_id, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS kind, revenue
  FROM campaign_events),
g AS (SELECT campaign_id,
  CAST(count(DISTINCT event_id) FILTER (WHERE kind = 'sent') AS BIGINT) AS sent,
  CAST(count(DISTINCT event_id) FILTER (WHERE kind = 'opened') AS BIGINT) AS opened,
  CAST(count(DISTINCT event_id) FILTER (WHERE kind = 'clicked') AS BIGINT) AS clicked,
  CAST(count(DISTINCT event_id) FILTER (WHERE kind = 'converted') AS BIGINT) AS converted,
  CAST(count(DISTINCT event_id) FILTER (WHERE kind = 'bounced') AS BIGINT) AS bounced,
  CAST(count(DISTINCT event_id) FILTER (WHERE kind = 'unsubscribed') AS BIGINT) AS unsubscribed,
  CAST(count(DISTINCT customer_id) FILTER (WHERE kind = 'sent') AS BIGINT) AS reach,
  CAST(coalesce(sum(revenue) FILTER (WHERE kind = 'converted'), 0) AS DECIMAL(28,2)) AS revenue
  FROM e GROUP BY campaign_id)
SELECT campaign_id, sent, opened, clicked, converted, bounced, unsubscribed, reach,
  CASE WHEN sent > 0 THEN CAST(opened AS DOUBLE) / sent END AS open_rate,
  CASE WHEN sent > 0 THEN CAST(clicked AS DOUBLE) / sent END AS click_rate,
  CASE WHEN sent > 0 THEN CAST(converted AS DOUBLE) / sent END AS conversion_rate, revenue FROM g
