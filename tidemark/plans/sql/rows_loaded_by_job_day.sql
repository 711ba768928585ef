-- Rows affected by finished statements per job and submit day.
WITH ev AS (SELECT DISTINCT * FROM statement_events),
fin AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY
      (status IN ('FINISHED', 'FAILED', 'ABORTED')) DESC, polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1
),
done AS (SELECT * FROM fin WHERE status IN ('FINISHED', 'FAILED', 'ABORTED')), rows AS (SELECT s.*, d.status AS outcome, d.result_rows AS final_rows FROM sql_statements s LEFT JOIN done d ON d.statement_id = s.statement_id)
SELECT job_name, CAST(submitted_ts AS DATE) AS submit_date, count(*) AS n_statements,
  count(*) FILTER (WHERE outcome = 'FINISHED') AS n_finished,
  coalesce(sum(final_rows) FILTER (WHERE outcome = 'FINISHED' AND final_rows >= 0), 0)::BIGINT AS rows_affected
FROM rows GROUP BY 1, 2
