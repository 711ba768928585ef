-- Statements submitted per hour and how many failed or were aborted.
WITH ev AS (SELECT DISTINCT * FROM statement_events),
fin AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY
      (status IN ('FINISHED', 'FAILED', 'ABORTED')) DESC, polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1
),
done AS (SELECT * FROM fin WHERE status IN ('FINISHED', 'FAILED', 'ABORTED')), rows AS (SELECT s.*, d.status AS outcome, d.result_rows AS final_rows FROM sql_statements s LEFT JOIN done d ON d.statement_id = s.statement_id)
SELECT date_trunc('hour', submitted_ts) AS hour_start, count(*) AS n_submitted,
  count(*) FILTER (WHERE outcome = 'FAILED') AS n_failed, count(*) FILTER (WHERE outcome = 'ABORTED') AS n_aborted,
  count(DISTINCT job_name) AS n_distinct_jobs
FROM rows GROUP BY 1
