-- The payload of every row is NULL if its key's greatest sequence holds a delete.
WITH tops AS (
  SELECT Identificator AS k, max(transact_id) AS top, max(CASE WHEN op = 'D' THEN transact_id END) AS top_delete
  FROM change_log WHERE op IS NOT NULL GROUP BY 1
), gone AS (SELECT k FROM tops WHERE top = top_delete)
SELECT Identificator, CASE WHEN k IS NULL THEN stringvar END AS stringvar, CASE WHEN k IS NULL THEN numvar END AS numvar,
  CASE WHEN k IS NULL THEN Boolvar END AS Boolvar, CASE WHEN k IS NULL THEN timevar END AS timevar,
  CASE WHEN k IS NULL THEN datevar END AS datevar, op, transact_id, commit_ts, landed_ts
FROM change_log LEFT JOIN gone ON Identificator = k
