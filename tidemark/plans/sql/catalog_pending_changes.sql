-- Per active catalog job: pending change rows, keys deleted and keys upserted by its next load.
WITH mark AS (SELECT max(transact_id) AS w FROM conformed_target),
cb AS (SELECT l.* FROM change_log l, mark WHERE l.transact_id > mark.w OR (mark.w IS NULL AND l.transact_id IS NOT NULL)),
lb AS (SELECT * FROM line_changes WHERE change_seq IS NOT NULL),
c_top AS (SELECT Identificator AS k, max(transact_id) AS t FROM cb WHERE op IS NOT NULL GROUP BY 1),
c_dw AS (
  SELECT count(DISTINCT Identificator) FILTER (WHERE op = 'D') AS del,
         (SELECT count(DISTINCT l.Identificator) FROM cb l WHERE l.op IS NOT NULL AND l.op <> 'D' AND l.Identificator IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM cb d WHERE d.op = 'D' AND d.Identificator = l.Identificator)) AS ups
  FROM cb WHERE Identificator IS NOT NULL
),
c_lw AS (
  SELECT count(*) FILTER (WHERE has_d) AS del, count(*) FILTER (WHERE NOT has_d) AS ups FROM (
    SELECT c_top.k, bool_or(cb.op = 'D') AS has_d FROM c_top JOIN cb ON cb.Identificator = c_top.k AND cb.transact_id = c_top.t
    WHERE cb.op IS NOT NULL AND c_top.k IS NOT NULL GROUP BY c_top.k)
),
l_top AS (SELECT order_ref, line_no, max(change_seq) AS t FROM lb WHERE op IS NOT NULL GROUP BY 1, 2),
l_dw AS (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT order_ref, line_no FROM lb WHERE op = 'D' AND order_ref IS NOT NULL AND line_no IS NOT NULL)) AS del,
         (SELECT count(*) FROM (SELECT DISTINCT order_ref, line_no FROM lb l WHERE l.op IS NOT NULL AND l.op <> 'D'
            AND l.order_ref IS NOT NULL AND l.line_no IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM lb d WHERE d.op = 'D' AND d.order_ref = l.order_ref AND d.line_no = l.line_no))) AS ups
),
l_lw AS (
  SELECT count(*) FILTER (WHERE has_d) AS del, count(*) FILTER (WHERE NOT has_d) AS ups FROM (
    SELECT t.order_ref, t.line_no, bool_or(lb.op = 'D') AS has_d FROM l_top t JOIN lb
      ON lb.order_ref = t.order_ref AND lb.line_no = t.line_no AND lb.change_seq = t.t
    WHERE lb.op IS NOT NULL GROUP BY 1, 2)
),
per_spec AS (
  SELECT 'transact_id' AS seq, 'delete_wins' AS conflict, 'change_log' AS log_table, (SELECT count(*) FROM cb) AS n, del, ups FROM c_dw
  UNION ALL SELECT 'transact_id', 'latest_wins', 'change_log', (SELECT count(*) FROM cb), del, ups FROM c_lw
  UNION ALL SELECT 'change_seq', 'delete_wins', 'line_changes', (SELECT count(*) FROM lb), del, ups FROM l_dw
  UNION ALL SELECT 'change_seq', 'latest_wins', 'line_changes', (SELECT count(*) FROM lb), del, ups FROM l_lw
)
SELECT c.job_name, c.target_table, p.log_table, c.conflict, p.n AS n_pending_rows, p.del AS n_delete_keys, p.ups AS n_upsert_keys
FROM job_catalog c JOIN per_spec p ON c.sequence_column = p.seq AND c.conflict = p.conflict
WHERE c.active
