-- Running statements are counted at every start and at every full hour.
WITH runs AS (
  SELECT statement_id, min(polled_ts) FILTER (status = 'STARTED') AS s,
    max(polled_ts) FILTER (status IN ('FINISHED', 'FAILED', 'ABORTED')) AS e FROM statement_events GROUP BY 1
), r AS (SELECT * FROM runs WHERE e > s),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(s)), max(e), INTERVAL 1 HOUR)) AS h FROM r),
points AS (SELECT s AS t FROM r UNION SELECT h FROM hours),
peaks AS (SELECT date_trunc('hour', t) AS h, max(n) AS peak FROM (SELECT t, count(*) AS n FROM points JOIN r ON s <= t AND t < e GROUP BY 1) GROUP BY 1)
SELECT h AS hour_start, peak AS peak_running,
  sum(date_diff('microsecond', greatest(s, h), least(e, h + INTERVAL 1 HOUR))) / 1e6 AS busy_seconds
FROM peaks JOIN r ON s < h + INTERVAL 1 HOUR AND e > h GROUP BY 1, 2
