-- Distinct keys inserted, updated and deleted per commit day.
SELECT CAST(commit_ts AS DATE) AS commit_date,
       count(DISTINCT Identificator) FILTER (WHERE op = 'I') AS n_inserted_keys,
       count(DISTINCT Identificator) FILTER (WHERE op = 'U') AS n_updated_keys,
       count(DISTINCT Identificator) FILTER (WHERE op = 'D') AS n_deleted_keys
FROM change_log WHERE Identificator IS NOT NULL AND op IN ('I', 'U', 'D') GROUP BY 1
