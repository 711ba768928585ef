-- Per payload column, updates compared with a single live previous row and how many changed it.
WITH d AS (SELECT DISTINCT * FROM change_log WHERE Identificator IS NOT NULL AND transact_id IS NOT NULL),
u AS (
  SELECT u.*, (SELECT max(p.transact_id) FROM d p WHERE p.Identificator = u.Identificator AND p.transact_id < u.transact_id) AS prev_seq
  FROM d u WHERE u.op = 'U'
),
single AS (
  SELECT Identificator, transact_id, any_value(stringvar) AS stringvar, any_value(numvar) AS numvar,
         any_value(Boolvar) AS Boolvar, any_value(timevar) AS timevar, any_value(datevar) AS datevar
  FROM d GROUP BY Identificator, transact_id
  HAVING count(*) = 1 AND bool_and(op IS NOT NULL AND op <> 'D')
),
pairs AS (
  SELECT u.stringvar IS DISTINCT FROM s.stringvar AS c1, u.numvar IS DISTINCT FROM s.numvar AS c2,
         u.Boolvar IS DISTINCT FROM s.Boolvar AS c3, u.timevar IS DISTINCT FROM s.timevar AS c4,
         u.datevar IS DISTINCT FROM s.datevar AS c5
  FROM u JOIN single s ON s.Identificator = u.Identificator AND s.transact_id = u.prev_seq
)
SELECT 'stringvar' AS column_name, count(*) AS n_compared, count(*) FILTER (WHERE c1) AS n_changed FROM pairs
UNION ALL SELECT 'numvar', count(*), count(*) FILTER (WHERE c2) FROM pairs
UNION ALL SELECT 'Boolvar', count(*), count(*) FILTER (WHERE c3) FROM pairs
UNION ALL SELECT 'timevar', count(*), count(*) FILTER (WHERE c4) FROM pairs
UNION ALL SELECT 'datevar', count(*), count(*) FILTER (WHERE c5) FROM pairs
