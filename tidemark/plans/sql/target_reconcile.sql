-- Keys missing on one side or differing between the target and the log as of the target's watermark.
WITH w AS (SELECT max(transact_id) AS w FROM conformed_target),
r AS (SELECT l.* FROM change_log l, w WHERE Identificator IS NOT NULL AND op IS NOT NULL AND transact_id IS NOT NULL
      AND (w.w IS NULL OR transact_id <= w.w)),
top AS (SELECT Identificator, max(transact_id) AS t FROM r GROUP BY 1),
at_top AS (SELECT r.* FROM r JOIN top ON r.Identificator = top.Identificator AND r.transact_id = top.t),
gone AS (SELECT DISTINCT Identificator FROM at_top WHERE op = 'D'),
picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY stringvar NULLS FIRST,
      numvar NULLS FIRST, Boolvar NULLS FIRST, timevar NULLS FIRST, datevar NULLS FIRST, op NULLS FIRST,
      commit_ts NULLS FIRST) AS n FROM at_top a
    WHERE op <> 'D' AND Identificator NOT IN (SELECT Identificator FROM gone)) WHERE n = 1
)
SELECT coalesce(t.Identificator, s.Identificator) AS Identificator,
       CASE WHEN s.Identificator IS NULL THEN 'only_target' WHEN t.Identificator IS NULL THEN 'only_log' ELSE 'differs' END AS status
FROM conformed_target t FULL OUTER JOIN picked s ON t.Identificator = s.Identificator
WHERE s.Identificator IS NULL OR t.Identificator IS NULL
   OR t.stringvar IS DISTINCT FROM s.stringvar OR t.numvar IS DISTINCT FROM s.numvar
   OR t.Boolvar IS DISTINCT FROM s.Boolvar OR t.timevar IS DISTINCT FROM s.timevar
   OR t.datevar IS DISTINCT FROM s.datevar
