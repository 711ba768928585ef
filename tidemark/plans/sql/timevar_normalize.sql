-- Business time text parsed whichever separator it uses.
WITH v AS (SELECT DISTINCT timevar FROM change_log WHERE timevar IS NOT NULL),
m AS (
  SELECT timevar, regexp_extract(timevar, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ :-])([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?$', ['d', 's', 't', 'f']) AS g
  FROM v
),
p AS (
  SELECT timevar, g, CASE WHEN g.d <> '' AND substr(g.d, 1, 4) <> '0000'
    THEN try_strptime(g.d || ' ' || g.t || CASE WHEN g.f = '' THEN '.0' ELSE g.f END, '%Y-%m-%d %H:%M:%S.%f') END AS ts
  FROM m
)
SELECT timevar, CAST(ts AS TIMESTAMP) AS parsed,
       CASE WHEN ts IS NULL THEN NULL WHEN g.s = ' ' THEN 'space' WHEN g.s = '-' THEN 'hyphen' ELSE 'colon' END AS separator
FROM p
