-- Net deletes and upserts above the target's watermark, with text sequences ordered as numbers.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(transact_id, '[0-9]{1,38}') THEN transact_id::DECIMAL(38, 0) END AS o FROM unpadded_log),
mark AS (SELECT max(CASE WHEN regexp_full_match(transact_id, '[0-9]{1,38}') THEN transact_id::DECIMAL(38, 0) END) AS w FROM unpadded_target),
batch AS (SELECT l.* FROM l, mark WHERE o > w OR (w IS NULL AND transact_id IS NOT NULL)),
dels AS (
  SELECT *, row_number() OVER (PARTITION BY Identificator ORDER BY o DESC NULLS LAST, stringvar NULLS FIRST, numvar NULLS FIRST,
    Boolvar NULLS FIRST, timevar NULLS FIRST, datevar NULLS FIRST, transact_id NULLS FIRST, commit_ts NULLS FIRST) AS n
  FROM batch WHERE op = 'D'
), live AS (
  SELECT *, rank() OVER (PARTITION BY Identificator ORDER BY o DESC NULLS LAST) AS n FROM batch b
  WHERE op <> 'D' AND NOT EXISTS (SELECT 1 FROM dels d WHERE d.Identificator = b.Identificator)
)
SELECT * EXCLUDE (o, n), 'delete' AS action FROM dels WHERE n = 1
UNION ALL
SELECT *, 'upsert' AS action FROM (SELECT DISTINCT * EXCLUDE (o, n) FROM live WHERE n = 1)
