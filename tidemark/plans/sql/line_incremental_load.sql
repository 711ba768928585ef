-- Lines as of the midpoint bound, then newer changes applied under delete-wins.
WITH span AS (SELECT epoch_us(min(commit_ts)) AS lo, epoch_us(max(commit_ts)) AS hi FROM line_changes),
cut AS (SELECT make_timestamp(lo + (hi - lo) // 2) AS c FROM span),
bound AS (SELECT max(change_seq) AS s FROM line_changes, cut WHERE commit_ts <= cut.c),
lv AS (SELECT l.* FROM line_changes l, bound WHERE order_ref IS NOT NULL AND line_no IS NOT NULL AND op IS NOT NULL
       AND change_seq IS NOT NULL AND change_seq <= bound.s),
cur AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_ref, line_no ORDER BY qty NULLS FIRST, unit_price NULLS FIRST,
      discount NULLS FIRST, sku NULLS FIRST,
      op NULLS FIRST, commit_ts NULLS FIRST, ship_to NULLS FIRST, tags NULLS FIRST, map_entries(attrs) NULLS FIRST) AS n
    FROM lv a WHERE (a.op <> 'D') AND NOT EXISTS (
      SELECT 1 FROM lv d WHERE d.op = 'D' AND d.order_ref = a.order_ref AND d.line_no = a.line_no AND d.change_seq = a.change_seq)
      AND a.change_seq = (SELECT max(change_seq) FROM lv m WHERE m.order_ref = a.order_ref AND m.line_no = a.line_no)
  ) WHERE n = 1
),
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
touched AS (SELECT order_ref, line_no FROM b WHERE op = 'D' UNION ALL SELECT order_ref, line_no FROM ups)
SELECT * FROM cur c WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.order_ref = c.order_ref AND t.line_no = c.line_no)
UNION ALL SELECT * FROM ups
