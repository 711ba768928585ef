-- The table as of the greatest sequence committed by the midpoint of the log's commit times.
WITH span AS (SELECT epoch_us(min(commit_ts)) AS lo, epoch_us(max(commit_ts)) AS hi FROM change_log),
cut AS (SELECT make_timestamp(lo + (hi - lo) * 1 // 2) AS c FROM span),
p AS (SELECT max(transact_id) AS p FROM change_log, cut WHERE commit_ts <= cut.c),
r AS (SELECT l.* FROM change_log l, p WHERE Identificator IS NOT NULL AND op IS NOT NULL AND transact_id IS NOT NULL
      AND transact_id <= p.p),
top AS (SELECT Identificator, max(transact_id) AS t FROM r GROUP BY 1),
at_top AS (SELECT r.* FROM r JOIN top ON r.Identificator = top.Identificator AND r.transact_id = top.t),
gone AS (SELECT DISTINCT Identificator FROM at_top WHERE op = 'D')
SELECT Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, transact_id, commit_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY stringvar NULLS FIRST,
      numvar NULLS FIRST, Boolvar NULLS FIRST, timevar NULLS FIRST, datevar NULLS FIRST, op NULLS FIRST,
      commit_ts NULLS FIRST) AS n FROM at_top a
  WHERE op <> 'D' AND Identificator NOT IN (SELECT Identificator FROM gone)) WHERE n = 1
