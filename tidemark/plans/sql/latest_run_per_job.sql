-- Each job's latest statement and how it ended.
WITH ev AS (SELECT DISTINCT * FROM statement_events),
fin AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY
      (status IN ('FINISHED', 'FAILED', 'ABORTED')) DESC, polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1
),
done AS (SELECT * FROM fin WHERE status IN ('FINISHED', 'FAILED', 'ABORTED')),
l AS (SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY submitted_ts DESC, statement_id DESC) AS n FROM sql_statements) WHERE n = 1)
SELECT l.job_name, l.statement_id, l.submitted_ts, d.status AS final_status
FROM l LEFT JOIN done d ON d.statement_id = l.statement_id
