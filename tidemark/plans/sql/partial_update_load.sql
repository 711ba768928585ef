-- Per key: the newest value of each payload column since the last delete, else the loaded one.
WITH l AS (
  SELECT *, list_transform(changed, lambda c: lower(c)) AS names FROM partial_log
  WHERE Identificator IS NOT NULL AND op IS NOT NULL AND transact_id IS NOT NULL
    AND transact_id > coalesce((SELECT max(transact_id) FROM partial_target), '') -- the loaded table is never empty here
), dels AS (SELECT Identificator, max(transact_id) AS gone FROM l WHERE op = 'D' GROUP BY 1),
live AS (SELECT l.* FROM l LEFT JOIN dels USING (Identificator) WHERE op <> 'D' AND (gone IS NULL OR transact_id > gone)),
news AS (
  SELECT Identificator AS k,
    arg_max(ROW(stringvar), ROW(transact_id, stringvar IS NOT NULL, stringvar)) FILTER (list_contains(names, 'stringvar')) AS stringvar,
    arg_max(ROW(numvar), ROW(transact_id, numvar IS NOT NULL, numvar)) FILTER (list_contains(names, 'numvar')) AS numvar,
    arg_max(ROW(Boolvar), ROW(transact_id, Boolvar IS NOT NULL, Boolvar)) FILTER (list_contains(names, 'boolvar')) AS Boolvar,
    arg_max(ROW(timevar), ROW(transact_id, timevar IS NOT NULL, timevar)) FILTER (list_contains(names, 'timevar')) AS timevar,
    arg_max(ROW(datevar), ROW(transact_id, datevar IS NOT NULL, datevar)) FILTER (list_contains(names, 'datevar')) AS datevar,
    max(transact_id) AS transact_id, arg_max(op, ROW(transact_id, op)) AS op, arg_max(commit_ts, ROW(transact_id, commit_ts)) AS commit_ts
  FROM live GROUP BY 1
), kept AS (SELECT * FROM partial_target WHERE Identificator NOT IN (SELECT Identificator FROM dels))
SELECT coalesce(n.k, t.Identificator) AS Identificator,
  CASE WHEN n.stringvar IS NULL THEN t.stringvar ELSE n.stringvar[1] END AS stringvar,
  CASE WHEN n.numvar IS NULL THEN t.numvar ELSE n.numvar[1] END AS numvar,
  CASE WHEN n.Boolvar IS NULL THEN t.Boolvar ELSE n.Boolvar[1] END AS Boolvar,
  CASE WHEN n.timevar IS NULL THEN t.timevar ELSE n.timevar[1] END AS timevar,
  CASE WHEN n.datevar IS NULL THEN t.datevar ELSE n.datevar[1] END AS datevar,
  coalesce(n.op, t.op) AS op, coalesce(n.transact_id, t.transact_id) AS transact_id, coalesce(n.commit_ts, t.commit_ts) AS commit_ts
FROM kept t FULL JOIN news n ON t.Identificator = n.k
