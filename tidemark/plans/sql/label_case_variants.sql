-- Names with several spellings that differ only in case.
WITH s AS (SELECT lower(stringvar) AS label, stringvar, count(*) AS n FROM change_log WHERE stringvar IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, stringvar) AS k FROM s)
SELECT label, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows, any_value(stringvar) FILTER (WHERE k = 1) AS top_spelling
FROM r GROUP BY label HAVING count(*) >= 2
