-- Keys with at least one percent of all change rows, exact counts.
SELECT Identificator, count(*) AS est_rows FROM change_log WHERE Identificator IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM change_log)
