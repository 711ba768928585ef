-- For each commit date, the table of all changes committed by then and that of all changes landed by then.
WITH l AS (SELECT Identificator AS k, op, transact_id AS t, commit_ts::DATE AS c, landed_ts::DATE AS a FROM change_log
           WHERE Identificator IS NOT NULL AND op IS NOT NULL AND transact_id IS NOT NULL),
days AS (SELECT DISTINCT c AS d FROM l),
tops AS (
  SELECT d, k, max(t) FILTER (c <= d) AS true_t, max(t) FILTER (a <= d) AS seen_t FROM days JOIN l ON c <= d OR a <= d GROUP BY 1, 2
), gone AS (SELECT DISTINCT d, k, t, c <= d AS committed, a <= d AS landed FROM days JOIN l ON c <= d OR a <= d WHERE op = 'D'),
s AS (
  SELECT d, k, true_t, seen_t,
    true_t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.d = tops.d AND g.k = tops.k AND g.t = true_t AND committed) AS is_true,
    seen_t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.d = tops.d AND g.k = tops.k AND g.t = seen_t AND landed) AS is_seen
  FROM tops
)
SELECT d AS report_date, count(*) FILTER (is_true) AS n_true, count(*) FILTER (is_seen) AS n_reported,
  count(*) FILTER (is_true AND NOT is_seen) AS n_missing, count(*) FILTER (is_seen AND NOT is_true) AS n_extra,
  count(*) FILTER (is_true AND is_seen AND true_t <> seen_t) AS n_outdated
FROM s GROUP BY 1
