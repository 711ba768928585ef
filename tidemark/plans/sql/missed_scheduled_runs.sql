-- Every minute of the statements' span is held against every schedule.
WITH span AS (SELECT min(submitted_ts) AS lo, max(submitted_ts) AS hi FROM sql_statements),
jobs AS (
  SELECT job_name, owner, string_split_regex(trim(schedule), '\s+') AS f FROM job_catalog
  WHERE active AND regexp_full_match(trim(schedule), '(\*|\d+|\*/\d+)(\s+(\*|\d+|\*/\d+)){4}')
), fields AS (
  SELECT job_name, owner, i, f[i] AS field, [0, 0, 1, 1, 0][i] AS low FROM jobs, range(1, 6) r(i) WHERE f[3] = '*' OR f[5] = '*'
), allowed AS (  -- the values at which each field holds
  SELECT job_name, owner, i, list(v) AS vs FROM fields, range(0, 60) r(v)
  WHERE field = '*' OR (field LIKE '*/%' AND v >= low AND (v - low) % substr(field, 3)::INT = 0)
     OR v = try_cast(field AS INT) OR (i = 5 AND field = '7' AND v = 0)
  GROUP BY ALL
), minutes AS (SELECT unnest(generate_series(date_trunc('minute', lo), hi, INTERVAL 1 MINUTE)) AS t FROM span),
due AS (
  SELECT job_name, owner, t, lead(t) OVER (PARTITION BY job_name ORDER BY t) AS next FROM (
    SELECT job_name, owner, max(vs) FILTER (i = 1) AS a, max(vs) FILTER (i = 2) AS b, max(vs) FILTER (i = 3) AS c,
      max(vs) FILTER (i = 4) AS d, max(vs) FILTER (i = 5) AS e FROM allowed GROUP BY ALL) j, minutes
  WHERE list_contains(a, minute(t)) AND list_contains(b, hour(t)) AND list_contains(c, day(t)) AND list_contains(d, month(t))
    AND list_contains(e, dayofweek(t))
)
SELECT d.job_name, d.owner, d.t AS due_ts FROM due d, span
WHERE d.t >= lo AND next <= hi AND NOT EXISTS (
  SELECT 1 FROM sql_statements s WHERE s.job_name = d.job_name AND s.submitted_ts >= d.t AND s.submitted_ts < d.next)
