-- Order-line changes above the midpoint bound, each line's newest change deciding.
WITH span AS (SELECT epoch_us(min(commit_ts)) AS lo, epoch_us(max(commit_ts)) AS hi FROM line_changes),
cut AS (SELECT make_timestamp(lo + (hi - lo) // 2) AS c FROM span),
bound AS (SELECT max(change_seq) AS s FROM line_changes, cut WHERE commit_ts <= cut.c),
b AS (SELECT l.* FROM line_changes l, bound WHERE l.change_seq > bound.s AND l.op IS NOT NULL),
top AS (SELECT order_ref, line_no, max(change_seq) AS t FROM b GROUP BY 1, 2),
at_top AS (SELECT b.* FROM b JOIN top ON b.order_ref IS NOT DISTINCT FROM top.order_ref
           AND b.line_no IS NOT DISTINCT FROM top.line_no AND b.change_seq = top.t),
gone AS (SELECT DISTINCT order_ref, line_no FROM at_top WHERE op = 'D'),
dels AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY order_ref, line_no ORDER BY commit_ts DESC NULLS LAST, sku DESC NULLS LAST) AS n
    FROM at_top WHERE op = 'D') WHERE n = 1
),
ups AS (
  SELECT DISTINCT ON (order_ref, line_no, op, change_seq, commit_ts, sku, qty, unit_price, discount, ship_to, tags, map_entries(attrs)) a.*
  FROM at_top a WHERE a.op <> 'D' AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.order_ref IS NOT DISTINCT FROM a.order_ref
    AND g.line_no IS NOT DISTINCT FROM a.line_no)
)
SELECT *, 'delete' AS action FROM dels UNION ALL SELECT *, 'upsert' AS action FROM ups
