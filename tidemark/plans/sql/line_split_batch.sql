-- Net deletes and upserts of order-line changes above the midpoint sequence bound.
WITH span AS (SELECT epoch_us(min(commit_ts)) AS lo, epoch_us(max(commit_ts)) AS hi FROM line_changes),
cut AS (SELECT make_timestamp(lo + (hi - lo) // 2) AS c FROM span),
bound AS (SELECT max(change_seq) AS s FROM line_changes, cut WHERE commit_ts <= cut.c),
b AS (SELECT l.* FROM line_changes l, bound WHERE l.change_seq > bound.s),
live AS (SELECT * FROM b WHERE op IS NOT NULL AND op <> 'D'),
top AS (SELECT order_ref, line_no, max(change_seq) AS t FROM live GROUP BY 1, 2),
ups AS (
  SELECT DISTINCT ON (order_ref, line_no, op, change_seq, commit_ts, sku, qty, unit_price, discount, ship_to, tags, map_entries(attrs)) l.*
  FROM live l JOIN top ON l.order_ref IS NOT DISTINCT FROM top.order_ref AND l.line_no IS NOT DISTINCT FROM top.line_no
   AND l.change_seq = top.t
  WHERE l.order_ref IS NULL OR l.line_no IS NULL OR NOT EXISTS (
    SELECT 1 FROM b d WHERE d.op = 'D' AND d.order_ref = l.order_ref AND d.line_no = l.line_no)
),
dels AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY order_ref, line_no ORDER BY change_seq DESC) AS n
    FROM b WHERE op = 'D') WHERE n = 1
)
SELECT *, 'delete' AS action FROM dels UNION ALL SELECT *, 'upsert' AS action FROM ups
