-- Current order lines: the newest change per line decides.
WITH lv AS (SELECT * FROM line_changes WHERE order_ref IS NOT NULL AND line_no IS NOT NULL AND op IS NOT NULL AND change_seq IS NOT NULL),
cur AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_ref, line_no ORDER BY qty NULLS FIRST, unit_price NULLS FIRST,
      discount NULLS FIRST, sku NULLS FIRST,
      op NULLS FIRST, commit_ts NULLS FIRST, ship_to NULLS FIRST, tags NULLS FIRST, map_entries(attrs) NULLS FIRST) AS n
    FROM lv a WHERE (a.op <> 'D') AND NOT EXISTS (
      SELECT 1 FROM lv d WHERE d.op = 'D' AND d.order_ref = a.order_ref AND d.line_no = a.line_no AND d.change_seq = a.change_seq)
      AND a.change_seq = (SELECT max(change_seq) FROM lv m WHERE m.order_ref = a.order_ref AND m.line_no = a.line_no)
  ) WHERE n = 1
)
SELECT * FROM cur
