-- Key and sequence pairs with several different row images.
WITH v AS (
  SELECT Identificator, transact_id, stringvar, numvar, Boolvar, timevar, datevar, op, count(*) AS c
  FROM change_log WHERE Identificator IS NOT NULL AND transact_id IS NOT NULL
  GROUP BY ALL
)
SELECT Identificator, transact_id, count(*) AS n_versions, sum(c)::BIGINT AS n_rows
FROM v GROUP BY Identificator, transact_id HAVING count(*) >= 2
