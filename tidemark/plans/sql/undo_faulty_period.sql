-- The state of every key before its first change of the faulty day.
WITH u AS (SELECT *, commit_ts >= '2026-02-10' AND commit_ts < '2026-02-11' AS faulty FROM change_log
           WHERE Identificator IS NOT NULL AND op IS NOT NULL AND transact_id IS NOT NULL),
k AS (SELECT Identificator AS k, min(transact_id) FILTER (faulty) AS s, max(transact_id) FILTER (NOT faulty) AS sound FROM u GROUP BY 1 HAVING s IS NOT NULL),
old AS (
  SELECT u.*, row_number() OVER (PARTITION BY k ORDER BY transact_id DESC, op = 'D' DESC, stringvar NULLS FIRST, numvar NULLS FIRST,
    Boolvar NULLS FIRST, timevar NULLS FIRST, datevar NULLS FIRST, op, commit_ts) AS n
  FROM k JOIN u ON u.Identificator = k AND transact_id < s WHERE sound IS NULL OR sound <= s
)
SELECT k AS Identificator, stringvar, numvar, Boolvar, timevar, datevar,
  CASE WHEN sound > s THEN 'conflict' WHEN old.Identificator IS NULL THEN 'delete' ELSE 'upsert' END AS action
FROM k LEFT JOIN old ON old.Identificator = k AND n = 1 AND op <> 'D'
