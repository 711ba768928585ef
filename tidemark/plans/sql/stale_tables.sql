-- Tables reached from those whose job failed last, with the least number of links (chains here are far shorter than 200).
WITH RECURSIVE done AS (
  SELECT statement_id, arg_max(status, ROW(polled_ts, event_id)) AS status FROM statement_events
  WHERE status IN ('FINISHED', 'FAILED', 'ABORTED') GROUP BY 1
), last AS (SELECT job_name, arg_max(statement_id, ROW(submitted_ts, statement_id)) AS statement_id FROM sql_statements GROUP BY 1),
failed AS (SELECT DISTINCT target_table AS t FROM job_catalog JOIN last USING (job_name) JOIN done USING (statement_id)
           WHERE active AND status IN ('FAILED', 'ABORTED')),
reach AS (
  SELECT t AS failed_table, t AS table_name, 0 AS steps FROM failed
  UNION
  SELECT r.failed_table, s.table_name, r.steps + 1 FROM reach r JOIN table_sources s ON s.source_table = r.table_name WHERE r.steps < 200
)
SELECT failed_table, table_name, min(steps)::INT AS steps FROM reach GROUP BY 1, 2
