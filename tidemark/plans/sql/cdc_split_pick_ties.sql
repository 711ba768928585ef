-- As the split, with one upsert per key: the first tied row by the payload columns, NULLs first.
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
picked AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY stringvar ASC NULLS FIRST,
      numvar ASC NULLS FIRST, Boolvar ASC NULLS FIRST, timevar ASC NULLS FIRST, datevar ASC NULLS FIRST,
      op ASC NULLS FIRST, commit_ts ASC NULLS FIRST, landed_ts ASC NULLS FIRST) AS n
    FROM ups) WHERE n = 1
)
SELECT *, 'delete' AS action FROM dels
UNION ALL
SELECT *, 'upsert' AS action FROM picked
