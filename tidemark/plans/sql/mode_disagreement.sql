-- Keys kept by newest-change-wins and lost by delete-wins over the whole log.
WITH b AS (SELECT * FROM change_log WHERE op IS NOT NULL),
top AS (SELECT Identificator, max(transact_id) AS t FROM b GROUP BY Identificator),
at_top AS (SELECT b.* FROM b JOIN top ON b.Identificator IS NOT DISTINCT FROM top.Identificator
           AND b.transact_id IS NOT DISTINCT FROM top.t),
gone AS (SELECT DISTINCT Identificator FROM at_top WHERE op = 'D'),
lw AS (SELECT DISTINCT Identificator FROM at_top a WHERE op <> 'D' AND Identificator IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.Identificator = a.Identificator)),
dw AS (SELECT DISTINCT l.Identificator FROM change_log l WHERE l.op IS NOT NULL AND l.op <> 'D'
       AND l.Identificator IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM change_log d WHERE d.op = 'D' AND d.Identificator = l.Identificator))
SELECT lw.Identificator,
       (SELECT max(transact_id) FROM change_log c WHERE c.Identificator = lw.Identificator AND c.op <> 'D') AS last_live_seq,
       (SELECT max(transact_id) FROM change_log c WHERE c.Identificator = lw.Identificator AND c.op = 'D') AS last_delete_seq
FROM lw WHERE lw.Identificator NOT IN (SELECT Identificator FROM dw)
