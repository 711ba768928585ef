-- The target at its own watermark: the newest change of each key decides unless the target holds a newer one.
WITH r AS (SELECT * EXCLUDE (landed_ts) FROM change_log WHERE Identificator IS NOT NULL AND op IS NOT NULL
           AND transact_id <= (SELECT max(transact_id) FROM conformed_target)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY transact_id DESC, op = 'D' DESC, stringvar NULLS FIRST,
    numvar NULLS FIRST, Boolvar NULLS FIRST, timevar NULLS FIRST, datevar NULLS FIRST, op, commit_ts NULLS FIRST) AS n FROM r
), decided AS (SELECT * EXCLUDE (n) FROM ranked WHERE n = 1)
SELECT t.* FROM conformed_target t LEFT JOIN decided d USING (Identificator)
WHERE d.transact_id IS NULL OR t.transact_id > d.transact_id
UNION ALL
SELECT d.* FROM decided d LEFT JOIN conformed_target t USING (Identificator)
WHERE d.op <> 'D' AND (t.transact_id IS NULL OR t.transact_id <= d.transact_id)
