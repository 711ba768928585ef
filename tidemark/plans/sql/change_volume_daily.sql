-- Rows, distinct rows and distinct keys per commit day and operation.
WITH d AS (SELECT CAST(commit_ts AS DATE) AS commit_date, * FROM change_log)
SELECT commit_date, op, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d d2
          WHERE d2.commit_date = g.commit_date AND d2.op IS NOT DISTINCT FROM g.op)) AS n_distinct_rows,
       count(DISTINCT Identificator) AS n_keys
FROM d g GROUP BY commit_date, op
