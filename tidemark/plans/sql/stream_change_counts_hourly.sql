-- Change rows and distinct keys per commit hour and operation.
SELECT date_trunc('hour', commit_ts) AS window_start, op, count(*) AS n_rows, count(DISTINCT Identificator) AS n_keys
FROM change_log WHERE op IN ('I', 'U', 'D') GROUP BY 1, 2
