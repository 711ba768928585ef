-- Statements that never reached a final status, with their latest response.
WITH ev AS (SELECT DISTINCT * FROM statement_events),
fin AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY
      (status IN ('FINISHED', 'FAILED', 'ABORTED')) DESC, polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1
),
done AS (SELECT * FROM fin WHERE status IN ('FINISHED', 'FAILED', 'ABORTED')),
lat AS (SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1)
SELECT s.statement_id, s.job_name, s.submitted_ts, l.status AS last_status, l.polled_ts AS last_polled_ts
FROM sql_statements s LEFT JOIN lat l ON l.statement_id = s.statement_id
WHERE s.statement_id NOT IN (SELECT statement_id FROM done)
