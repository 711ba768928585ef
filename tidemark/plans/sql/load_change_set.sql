-- Keys the scheduled load inserts, updates or deletes.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
b AS (SELECT l.* FROM change_log l, mark WHERE Identificator IS NOT NULL AND op IS NOT NULL
      AND transact_id IS NOT NULL AND (mark.w IS NULL OR transact_id > mark.w)),
dk AS (SELECT DISTINCT Identificator FROM b WHERE op = 'D'),
live AS (SELECT * FROM b WHERE op <> 'D' AND Identificator NOT IN (SELECT Identificator FROM dk)),
top AS (SELECT Identificator, max(transact_id) AS t FROM live GROUP BY 1)
SELECT d.Identificator, 'delete' AS change, t.transact_id AS old_transact_id, CAST(NULL AS VARCHAR) AS new_transact_id
FROM dk d JOIN conformed_target t ON t.Identificator = d.Identificator
UNION ALL
SELECT top.Identificator, CASE WHEN t.Identificator IS NULL THEN 'insert' ELSE 'update' END, t.transact_id, top.t
FROM top LEFT JOIN conformed_target t ON t.Identificator = top.Identificator
