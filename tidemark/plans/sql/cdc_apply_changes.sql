-- Net changes of the whole log merged into the target.
WITH batch AS (SELECT * FROM change_log),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY Identificator ORDER BY transact_id DESC NULLS LAST) AS r
  FROM batch WHERE op IS NOT NULL AND op <> 'D'
), latest AS (SELECT * EXCLUDE (r) FROM ranked WHERE r = 1),
dkeys AS (SELECT DISTINCT Identificator FROM batch WHERE op = 'D' AND Identificator IS NOT NULL),
kept AS (SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM dkeys d WHERE d.Identificator = l.Identificator)),
dels AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY transact_id DESC NULLS LAST,
      Identificator DESC NULLS LAST, stringvar DESC NULLS LAST, numvar DESC NULLS LAST,
      Boolvar DESC NULLS LAST, timevar DESC NULLS LAST, datevar DESC NULLS LAST, op DESC NULLS LAST,
      transact_id DESC NULLS LAST, commit_ts DESC NULLS LAST, landed_ts DESC NULLS LAST) AS n
    FROM batch WHERE op = 'D') WHERE n = 1
),
ups AS (SELECT DISTINCT * FROM kept),
touched AS (
  SELECT Identificator FROM dels UNION ALL SELECT Identificator FROM ups
)
SELECT * FROM conformed_target t
WHERE NOT EXISTS (SELECT 1 FROM touched k WHERE k.Identificator = t.Identificator)
UNION ALL
SELECT Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, transact_id, commit_ts FROM ups
