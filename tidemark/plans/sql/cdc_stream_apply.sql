-- Live rows after applying every usable change whose sequence beats the key's current one;
-- equal sequences keep the current row, tied log rows go to the first by the other columns.
WITH r AS (SELECT * FROM change_log WHERE Identificator IS NOT NULL AND op IS NOT NULL AND transact_id IS NOT NULL),
best AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY transact_id DESC, stringvar NULLS FIRST,
      numvar NULLS FIRST, Boolvar NULLS FIRST, timevar NULLS FIRST, datevar NULLS FIRST, op NULLS FIRST,
      commit_ts NULLS FIRST, landed_ts NULLS FIRST) AS n FROM r) WHERE n = 1
),
merged AS (
  SELECT CASE WHEN t.Identificator IS NULL OR b.transact_id > t.transact_id THEN 1 ELSE 0 END AS take_new,
         t.Identificator AS t_id, t.stringvar AS t_s, t.numvar AS t_n, t.Boolvar AS t_b, t.timevar AS t_t,
         t.datevar AS t_d, t.op AS t_op, t.transact_id AS t_seq, t.commit_ts AS t_c, b.*
  FROM conformed_target t FULL OUTER JOIN best b ON t.Identificator = b.Identificator
)
SELECT * FROM (
  SELECT CASE WHEN take_new = 1 THEN Identificator ELSE t_id END AS Identificator,
         CASE WHEN take_new = 1 THEN stringvar ELSE t_s END AS stringvar,
         CASE WHEN take_new = 1 THEN numvar ELSE t_n END AS numvar,
         CASE WHEN take_new = 1 THEN Boolvar ELSE t_b END AS Boolvar,
         CASE WHEN take_new = 1 THEN timevar ELSE t_t END AS timevar,
         CASE WHEN take_new = 1 THEN datevar ELSE t_d END AS datevar,
         CASE WHEN take_new = 1 THEN op ELSE t_op END AS op,
         CASE WHEN take_new = 1 THEN transact_id ELSE t_seq END AS transact_id,
         CASE WHEN take_new = 1 THEN commit_ts ELSE t_c END AS commit_ts
  FROM merged) WHERE op <> 'D'
