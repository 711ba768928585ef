-- Rank of each live row among its key's rows, newest first, ties sharing a rank.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
batch AS (
  SELECT l.* FROM change_log l, mark
  WHERE l.transact_id > mark.w OR (mark.w IS NULL AND l.transact_id IS NOT NULL)
)
SELECT *, CAST(rank() OVER (PARTITION BY Identificator ORDER BY transact_id DESC NULLS LAST) AS INTEGER) AS version_rank
FROM batch WHERE op IS NOT NULL AND op <> 'D'
