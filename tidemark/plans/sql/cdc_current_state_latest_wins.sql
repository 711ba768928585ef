-- The whole log reduced with the newest change deciding.
WITH src AS (SELECT * FROM change_log),
b AS (SELECT * FROM src WHERE op IS NOT NULL),
top AS (SELECT Identificator, max(transact_id) AS t FROM b GROUP BY Identificator),
at_top AS (
  SELECT b.* FROM b JOIN top ON b.Identificator IS NOT DISTINCT FROM top.Identificator
   AND b.transact_id IS NOT DISTINCT FROM top.t
),
gone AS (SELECT DISTINCT Identificator FROM at_top WHERE op = 'D'),
lw_dels AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY
      Identificator DESC NULLS LAST, stringvar DESC NULLS LAST, numvar DESC NULLS LAST,
      Boolvar DESC NULLS LAST, timevar DESC NULLS LAST, datevar DESC NULLS LAST, op DESC NULLS LAST,
      transact_id DESC NULLS LAST, commit_ts DESC NULLS LAST, landed_ts DESC NULLS LAST) AS n
    FROM at_top WHERE op = 'D') WHERE n = 1
),
lw_ups AS (
  SELECT DISTINCT * FROM at_top a
  WHERE a.op <> 'D' AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.Identificator IS NOT DISTINCT FROM a.Identificator)
)
SELECT Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, transact_id, commit_ts FROM lw_ups
