-- The target after the scheduled load: delete-wins, one row per key, ties picked by payload.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
b AS (SELECT l.* FROM change_log l, mark WHERE Identificator IS NOT NULL AND op IS NOT NULL
      AND transact_id IS NOT NULL AND (mark.w IS NULL OR transact_id > mark.w)),
dk AS (SELECT DISTINCT Identificator FROM b WHERE op = 'D'),
live AS (SELECT * FROM b WHERE op <> 'D' AND Identificator NOT IN (SELECT Identificator FROM dk)),
top AS (SELECT Identificator, max(transact_id) AS t FROM live GROUP BY 1),
ups AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.Identificator ORDER BY stringvar NULLS FIRST, numvar NULLS FIRST,
      Boolvar NULLS FIRST, timevar NULLS FIRST, datevar NULLS FIRST, op NULLS FIRST, commit_ts NULLS FIRST) AS n
    FROM live l JOIN top ON l.Identificator = top.Identificator AND l.transact_id = top.t) WHERE n = 1
)
SELECT * FROM conformed_target t
WHERE t.Identificator NOT IN (SELECT Identificator FROM dk) AND t.Identificator NOT IN (SELECT Identificator FROM ups)
UNION ALL
SELECT Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, transact_id, commit_ts FROM ups
