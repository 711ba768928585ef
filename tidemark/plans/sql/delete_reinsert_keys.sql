-- Keys with a live row after their first delete.
WITH r AS (SELECT * FROM change_log WHERE Identificator IS NOT NULL AND op IS NOT NULL AND transact_id IS NOT NULL),
s AS (
  SELECT Identificator, min(transact_id) FILTER (WHERE op = 'D') AS first_delete_seq,
         max(transact_id) FILTER (WHERE op <> 'D') AS last_live_seq,
         count(DISTINCT transact_id) FILTER (WHERE op = 'D') AS n_deletes
  FROM r GROUP BY Identificator
)
SELECT * FROM s WHERE last_live_seq > first_delete_seq
