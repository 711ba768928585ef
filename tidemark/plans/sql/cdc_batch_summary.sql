-- One monitoring row for the batch above the target watermark.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
batch AS (SELECT l.* FROM change_log l, mark WHERE l.transact_id > mark.w OR (mark.w IS NULL AND l.transact_id IS NOT NULL)),
ranked AS (SELECT *, rank() OVER (PARTITION BY Identificator ORDER BY transact_id DESC NULLS LAST) AS r
           FROM batch WHERE op IS NOT NULL AND op <> 'D'),
dkeys AS (SELECT DISTINCT Identificator FROM batch WHERE op = 'D' AND Identificator IS NOT NULL),
ups AS (SELECT DISTINCT * EXCLUDE (r) FROM ranked WHERE r = 1 AND Identificator IS NOT NULL
        AND Identificator NOT IN (SELECT Identificator FROM dkeys)),
per_key AS (SELECT Identificator, count(*) AS n FROM ups GROUP BY 1)
SELECT (SELECT w FROM mark) AS target_watermark, (SELECT max(transact_id) FROM batch) AS batch_watermark,
       (SELECT count(*) FROM batch) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM batch)) AS n_distinct_rows,
       (SELECT count(DISTINCT Identificator) FROM batch) AS n_keys,
       (SELECT count(*) FROM batch WHERE Identificator IS NULL) AS n_null_key_rows,
       (SELECT count(*) FROM batch WHERE op IS NULL) AS n_null_op_rows,
       (SELECT count(*) FROM dkeys) AS n_delete_keys,
       (SELECT count(*) FROM per_key) AS n_upsert_keys,
       (SELECT count(*) FROM per_key WHERE n > 1) AS n_tied_keys
