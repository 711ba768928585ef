-- Current order lines after applying every usable change in sequence order to an empty table:
-- the greatest change_seq per line decides, ties to the first row by the other columns; deletes remove the line.
WITH r AS (SELECT * FROM line_changes WHERE order_ref IS NOT NULL AND line_no IS NOT NULL AND op IS NOT NULL
           AND change_seq IS NOT NULL),
best AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_ref, line_no ORDER BY change_seq DESC, op NULLS FIRST,
      commit_ts NULLS FIRST, sku NULLS FIRST, qty NULLS FIRST, unit_price NULLS FIRST, discount NULLS FIRST,
      ship_to NULLS FIRST, tags NULLS FIRST, map_entries(attrs) NULLS FIRST) AS n FROM r) WHERE n = 1
)
SELECT * FROM best WHERE op <> 'D'
