-- Pairs of statements of one target table whose running times overlap.
WITH runs AS (
  SELECT statement_id, min(polled_ts) FILTER (status = 'STARTED') AS s,
    max(polled_ts) FILTER (status IN ('FINISHED', 'FAILED', 'ABORTED')) AS e FROM statement_events GROUP BY 1
), r AS (
  SELECT runs.*, target_table FROM runs JOIN sql_statements USING (statement_id) JOIN job_catalog USING (job_name) WHERE e > s
)
SELECT a.target_table, a.statement_id AS first_statement_id, b.statement_id AS second_statement_id,
  date_diff('microsecond', b.s, least(a.e, b.e)) / 1e6 AS overlap_seconds
FROM r a JOIN r b ON a.target_table = b.target_table AND b.s < a.e AND (a.s < b.s OR (a.s = b.s AND a.statement_id < b.statement_id))
