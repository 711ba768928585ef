-- Invalid change rows with the first rule they break.
SELECT * FROM (
  SELECT *, CASE
    WHEN Identificator IS NULL THEN 'null_key'
    WHEN op IS NULL OR op NOT IN ('I', 'U', 'D', '') THEN 'bad_op'
    WHEN transact_id IS NULL THEN 'bad_sequence'
    WHEN op = '' AND transact_id <> '' THEN 'bad_sequence'
    WHEN op <> '' AND NOT regexp_full_match(transact_id, '[0-9]{20}') THEN 'bad_sequence'
  END AS reason FROM change_log) WHERE reason IS NOT NULL
