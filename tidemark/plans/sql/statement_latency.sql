-- Queue and total time of statements with a final status.
WITH ev AS (SELECT DISTINCT * FROM statement_events),
fin AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY
      (status IN ('FINISHED', 'FAILED', 'ABORTED')) DESC, polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1
),
done AS (SELECT * FROM fin WHERE status IN ('FINISHED', 'FAILED', 'ABORTED')),
st AS (SELECT statement_id, min(polled_ts) AS started FROM ev WHERE status = 'STARTED' GROUP BY 1)
SELECT s.statement_id, s.job_name, d.status AS final_status,
  (epoch_us(st.started) - epoch_us(s.submitted_ts)) / 1000000.0 AS queue_seconds,
  (epoch_us(d.polled_ts) - epoch_us(s.submitted_ts)) / 1000000.0 AS total_seconds
FROM sql_statements s JOIN done d ON d.statement_id = s.statement_id
LEFT JOIN st ON st.statement_id = s.statement_id
