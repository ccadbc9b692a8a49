-- campaign_device_engagement: reference statement over the raw tables, default parameters.
WITH e AS (SELECT DISTINCT event_id, campaign_id, json_extract_string(payload, '$.device') AS device,
  lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS kind FROM campaign_events),
g AS (SELECT campaign_id, device,
  CAST(count(*) FILTER (WHERE kind = 'sent') AS BIGINT) AS sent, CAST(count(*) FILTER (WHERE kind = 'opened') AS BIGINT) AS opened,
  CAST(count(*) FILTER (WHERE kind = 'clicked') AS BIGINT) AS clicked, CAST(count(*) FILTER (WHERE kind = 'converted') AS BIGINT) AS converted
  FROM e GROUP BY ALL)
SELECT *, CASE WHEN sent > 0 THEN CAST(opened AS DOUBLE) / sent END AS open_rate,
  CASE WHEN sent > 0 THEN CAST(clicked AS DOUBLE) / sent END AS click_rate,
  CASE WHEN sent > 0 THEN CAST(converted AS DOUBLE) / sent END AS conversion_rate FROM g
