-- Ten consecutive slices loaded in turn with newest-change-wins: keyed rows equal one load;
-- each slice adds its own upserts of the NULL key, which match nothing.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
batch AS (SELECT l.* FROM change_log l, mark WHERE l.transact_id > mark.w OR (mark.w IS NULL AND l.transact_id IS NOT NULL)),
src AS (SELECT * FROM batch),
b AS (SELECT * FROM src WHERE op IS NOT NULL),
top AS (SELECT Identificator, max(transact_id) AS t FROM b GROUP BY Identificator),
at_top AS (SELECT b.* FROM b JOIN top ON b.Identificator IS NOT DISTINCT FROM top.Identificator
   AND b.transact_id IS NOT DISTINCT FROM top.t),
gone AS (SELECT DISTINCT Identificator FROM at_top WHERE op = 'D'),
lw_ups AS (SELECT DISTINCT * FROM at_top a WHERE a.op <> 'D' AND a.Identificator IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.Identificator = a.Identificator)),
touched AS (SELECT Identificator FROM gone UNION ALL SELECT Identificator FROM lw_ups),
seqs AS (SELECT s, row_number() OVER (ORDER BY s) - 1 AS pos FROM (SELECT DISTINCT transact_id AS s FROM batch)),
n AS (SELECT count(*) AS n, least(10, count(*)) AS k FROM seqs),
p AS (SELECT n // k AS q, n % k AS r FROM n),
runs AS (SELECT s, CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // q END AS run FROM seqs, p),
nb AS (SELECT b.*, runs.run FROM b JOIN runs ON b.transact_id = runs.s WHERE b.Identificator IS NULL),
ntop AS (SELECT run, max(transact_id) AS t FROM nb GROUP BY run),
nat AS (SELECT nb.* FROM nb JOIN ntop ON nb.run = ntop.run AND nb.transact_id = ntop.t),
ngone AS (SELECT DISTINCT run FROM nat WHERE op = 'D'),
nups AS (SELECT DISTINCT * EXCLUDE (run) FROM nat WHERE op <> 'D' AND run NOT IN (SELECT run FROM ngone))
SELECT * FROM conformed_target t WHERE NOT EXISTS (SELECT 1 FROM touched k WHERE k.Identificator = t.Identificator)
UNION ALL SELECT Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, transact_id, commit_ts FROM lw_ups
UNION ALL SELECT Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, transact_id, commit_ts FROM nups
