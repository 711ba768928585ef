-- Statement kinds by leading keyword, with text lengths.
SELECT upper(coalesce(regexp_extract(sql_text, '^\s*(\S+)', 1), '')) AS keyword, count(*) AS n_statements,
       avg(length(sql_text)) AS avg_chars, max(length(sql_text))::BIGINT AS max_chars
FROM sql_statements GROUP BY 1
