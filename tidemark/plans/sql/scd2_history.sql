-- Every distinct live version with the sequence range it was current.
WITH r AS (SELECT DISTINCT Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, transact_id, commit_ts
           FROM change_log WHERE Identificator IS NOT NULL AND op IS NOT NULL AND transact_id IS NOT NULL),
s AS (SELECT DISTINCT Identificator, transact_id FROM r),
n AS (SELECT Identificator, transact_id, lead(transact_id) OVER (PARTITION BY Identificator ORDER BY transact_id) AS nxt FROM s)
SELECT r.Identificator, stringvar, numvar, Boolvar, timevar, datevar, op, r.transact_id AS valid_from_seq,
       commit_ts AS valid_from_ts, n.nxt AS valid_to_seq, n.nxt IS NULL AS is_current
FROM r JOIN n ON r.Identificator = n.Identificator AND r.transact_id = n.transact_id
WHERE r.op <> 'D'
