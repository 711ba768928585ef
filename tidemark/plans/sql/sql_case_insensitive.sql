-- Names counted with case ignored.
SELECT lower(stringvar) AS label, count(*) AS n_rows FROM change_log WHERE stringvar IS NOT NULL GROUP BY 1
