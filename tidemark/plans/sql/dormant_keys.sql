-- Live keys (newest change deciding) idle for over 30 days before the log's end.
WITH src AS (SELECT * FROM change_log),
b AS (SELECT * FROM src WHERE op IS NOT NULL),
top AS (SELECT Identificator, max(transact_id) AS t FROM b GROUP BY Identificator),
at_top AS (SELECT b.* FROM b JOIN top ON b.Identificator IS NOT DISTINCT FROM top.Identificator
           AND b.transact_id IS NOT DISTINCT FROM top.t),
gone AS (SELECT DISTINCT Identificator FROM at_top WHERE op = 'D'),
live AS (SELECT DISTINCT Identificator FROM at_top a WHERE op <> 'D' AND Identificator IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.Identificator = a.Identificator)),
e AS (SELECT max(commit_ts) AS e FROM change_log),
last AS (SELECT Identificator, max(commit_ts) AS last_commit_ts FROM change_log WHERE Identificator IS NOT NULL GROUP BY 1)
SELECT l.Identificator, l.last_commit_ts,
       CAST(floor((epoch_us(e.e) - epoch_us(l.last_commit_ts)) / 86400000000.0) AS INTEGER) AS idle_days
FROM live JOIN last l ON l.Identificator = live.Identificator, e
WHERE l.last_commit_ts < e.e - INTERVAL 30 DAY
