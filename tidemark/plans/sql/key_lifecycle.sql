-- Per key change history summary.
WITH d AS (SELECT DISTINCT * FROM change_log WHERE Identificator IS NOT NULL),
top AS (SELECT Identificator, max(transact_id) FILTER (WHERE op IS NOT NULL AND transact_id IS NOT NULL) AS t FROM d GROUP BY 1),
lastop AS (
  SELECT d.Identificator, CASE WHEN bool_or(d.op = 'D') THEN 'D' ELSE min(d.op) END AS last_op
  FROM d JOIN top ON d.Identificator = top.Identificator AND d.transact_id = top.t
  WHERE d.op IS NOT NULL GROUP BY 1
)
SELECT d.Identificator, count(*) AS n_versions, count(*) FILTER (WHERE op = 'D') AS n_deletes,
       coalesce(bool_or(op = ''), false) AS has_snapshot, min(commit_ts) AS first_commit_ts,
       max(commit_ts) AS last_commit_ts, any_value(l.last_op) AS last_op
FROM d LEFT JOIN lastop l ON d.Identificator = l.Identificator GROUP BY d.Identificator
