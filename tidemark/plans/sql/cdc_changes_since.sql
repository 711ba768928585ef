-- Log rows strictly above the target watermark.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
batch AS (
  SELECT l.* FROM change_log l, mark
  WHERE l.transact_id > mark.w OR (mark.w IS NULL AND l.transact_id IS NOT NULL)
)
SELECT * FROM batch
