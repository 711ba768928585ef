-- Distinct top live rows of keys without a delete.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
batch AS (
  SELECT l.* FROM change_log l, mark
  WHERE l.transact_id > mark.w OR (mark.w IS NULL AND l.transact_id IS NOT NULL)
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY Identificator ORDER BY transact_id DESC NULLS LAST) AS r
  FROM batch WHERE op IS NOT NULL AND op <> 'D'
), latest AS (SELECT * EXCLUDE (r) FROM ranked WHERE r = 1),
dkeys AS (SELECT DISTINCT Identificator FROM batch WHERE op = 'D' AND Identificator IS NOT NULL),
kept AS (SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM dkeys d WHERE d.Identificator = l.Identificator))
SELECT DISTINCT * FROM kept
