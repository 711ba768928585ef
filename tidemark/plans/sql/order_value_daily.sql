-- For each commit day, the current lines of all rows committed up to that day.
WITH lv AS (SELECT *, commit_ts::DATE AS d FROM line_changes
            WHERE order_ref IS NOT NULL AND line_no IS NOT NULL AND op IS NOT NULL AND change_seq IS NOT NULL),
days AS (SELECT DISTINCT d AS commit_date FROM lv),
ranked AS (
  SELECT commit_date, lv.*, row_number() OVER (PARTITION BY commit_date, order_ref, line_no ORDER BY change_seq DESC,
    op = 'D' DESC, qty NULLS FIRST, unit_price NULLS FIRST, discount NULLS FIRST, sku NULLS FIRST) AS n
  FROM days JOIN lv ON d <= commit_date
)
SELECT commit_date, count(DISTINCT order_ref) FILTER (op <> 'D') AS n_orders, count(*) FILTER (op <> 'D') AS n_lines,
  coalesce(sum((qty::DOUBLE * unit_price::DOUBLE * (1 - coalesce(discount, 0)))::DECIMAL(38, 10)) FILTER (op <> 'D'), 0)::DOUBLE AS amount
FROM ranked WHERE n = 1 GROUP BY 1
