-- Rows delivered more than once.
SELECT *, count(*) AS copies FROM change_log GROUP BY ALL HAVING count(*) >= 2
