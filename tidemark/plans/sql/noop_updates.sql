-- Updates repeating a live previous version's payload.
WITH d AS (SELECT DISTINCT * FROM change_log WHERE Identificator IS NOT NULL AND transact_id IS NOT NULL),
u AS (
  SELECT u.*, (SELECT max(p.transact_id) FROM d p WHERE p.Identificator = u.Identificator AND p.transact_id < u.transact_id) AS prev_seq
  FROM d u WHERE u.op = 'U'
)
SELECT DISTINCT u.Identificator, u.transact_id FROM u JOIN d p
  ON p.Identificator = u.Identificator AND p.transact_id = u.prev_seq
 AND p.op IS NOT NULL AND p.op <> 'D'
 AND p.stringvar IS NOT DISTINCT FROM u.stringvar AND p.numvar IS NOT DISTINCT FROM u.numvar
 AND p.Boolvar IS NOT DISTINCT FROM u.Boolvar AND p.timevar IS NOT DISTINCT FROM u.timevar
 AND p.datevar IS NOT DISTINCT FROM u.datevar
