-- Row counts of the scheduled load.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
b AS (SELECT l.* FROM change_log l, mark WHERE Identificator IS NOT NULL AND op IS NOT NULL
      AND transact_id IS NOT NULL AND (mark.w IS NULL OR transact_id > mark.w)),
dk AS (SELECT DISTINCT Identificator FROM b WHERE op = 'D'),
live AS (SELECT * FROM b WHERE op <> 'D' AND Identificator NOT IN (SELECT Identificator FROM dk)),
up AS (SELECT DISTINCT Identificator FROM live),
c AS (
  SELECT count(*) FILTER (WHERE t.Identificator IS NULL) AS ins, count(*) FILTER (WHERE t.Identificator IS NOT NULL) AS upd
  FROM up LEFT JOIN conformed_target t ON t.Identificator = up.Identificator
),
d AS (SELECT count(*) AS del FROM dk JOIN conformed_target t ON t.Identificator = dk.Identificator),
n AS (SELECT count(*) AS n FROM conformed_target)
SELECT c.ins AS rows_inserted, c.upd AS rows_updated, d.del AS rows_deleted, n.n - c.upd - d.del AS rows_unchanged,
       n.n - d.del + c.ins AS rows_after
FROM c, d, n
