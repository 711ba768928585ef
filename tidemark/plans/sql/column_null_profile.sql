-- NULL and empty values per column.
SELECT 'Identificator' AS column_name, count(*) AS n_rows, count(*) - count(Identificator) AS n_null, count(*) FILTER (WHERE Identificator = '') AS n_empty FROM change_log
UNION ALL SELECT 'stringvar', count(*), count(*) - count(stringvar), count(*) FILTER (WHERE stringvar = '') FROM change_log
UNION ALL SELECT 'numvar', count(*), count(*) - count(numvar), NULL FROM change_log
UNION ALL SELECT 'Boolvar', count(*), count(*) - count(Boolvar), NULL FROM change_log
UNION ALL SELECT 'timevar', count(*), count(*) - count(timevar), count(*) FILTER (WHERE timevar = '') FROM change_log
UNION ALL SELECT 'datevar', count(*), count(*) - count(datevar), count(*) FILTER (WHERE datevar = '') FROM change_log
UNION ALL SELECT 'op', count(*), count(*) - count(op), count(*) FILTER (WHERE op = '') FROM change_log
UNION ALL SELECT 'transact_id', count(*), count(*) - count(transact_id), count(*) FILTER (WHERE transact_id = '') FROM change_log
UNION ALL SELECT 'commit_ts', count(*), count(*) - count(commit_ts), NULL FROM change_log
UNION ALL SELECT 'landed_ts', count(*), count(*) - count(landed_ts), NULL FROM change_log
