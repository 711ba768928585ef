-- The whole log reduced with a delete anywhere removing its key.
WITH batch AS (SELECT * FROM change_log),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY Identificator ORDER BY transact_id DESC NULLS LAST) AS r
  FROM batch WHERE op IS NOT NULL AND op <> 'D'
), latest AS (SELECT * EXCLUDE (r) FROM ranked WHERE r = 1),
dkeys AS (SELECT DISTINCT Identificator FROM batch WHERE op = 'D' AND Identificator IS NOT NULL),
kept AS (SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM dkeys d WHERE d.Identificator = l.Identificator))
SELECT DISTINCT Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, transact_id, commit_ts
FROM (SELECT DISTINCT * FROM kept)
