-- Twenty keys with the most distinct non-snapshot rows.
WITH c AS (
  SELECT Identificator, count(*) AS n_changes FROM (
    SELECT DISTINCT * FROM change_log WHERE Identificator IS NOT NULL AND (op IS NULL OR op <> ''))
  GROUP BY Identificator
)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, Identificator) AS INTEGER) AS rank, Identificator, n_changes
FROM c ORDER BY n_changes DESC, Identificator LIMIT 20
