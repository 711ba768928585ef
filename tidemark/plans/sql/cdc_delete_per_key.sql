-- Newest tombstone per key; among tied ones the greatest row, NULL lowest.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
batch AS (
  SELECT l.* FROM change_log l, mark
  WHERE l.transact_id > mark.w OR (mark.w IS NULL AND l.transact_id IS NOT NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY transact_id DESC NULLS LAST,
    Identificator DESC NULLS LAST, stringvar DESC NULLS LAST, numvar DESC NULLS LAST,
    Boolvar DESC NULLS LAST, timevar DESC NULLS LAST, datevar DESC NULLS LAST, op DESC NULLS LAST,
    transact_id DESC NULLS LAST, commit_ts DESC NULLS LAST, landed_ts DESC NULLS LAST) AS n
  FROM batch WHERE op = 'D'
)
SELECT * EXCLUDE (n) FROM ranked WHERE n = 1
