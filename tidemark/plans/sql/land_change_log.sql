-- Valid change rows, copies kept.
SELECT * FROM change_log
WHERE Identificator IS NOT NULL AND op IN ('I', 'U', 'D', '') AND transact_id IS NOT NULL
  AND ((op = '' AND transact_id = '') OR (op <> '' AND regexp_full_match(transact_id, '[0-9]{20}')))
