-- budget_load: reference statement over the raw tables, default parameters.
WITH budget AS (SELECT entry_no, CASE WHEN regexp_full_match(month_ref, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(month_ref AS DATE) END AS month, CASE WHEN regexp_full_match(media_cost, '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(media_cost AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS media_cost FROM media_budget WHERE channel IS NULL)
SELECT * FROM budget
