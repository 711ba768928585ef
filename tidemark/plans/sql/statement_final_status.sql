-- Final status and message of every polled statement.
WITH ev AS (SELECT DISTINCT * FROM statement_events),
fin AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY
      (status IN ('FINISHED', 'FAILED', 'ABORTED')) DESC, polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1
),
done AS (SELECT * FROM fin WHERE status IN ('FINISHED', 'FAILED', 'ABORTED'))
SELECT statement_id, status,
  CASE status WHEN 'FINISHED' THEN 'Statement finished sucsessfully' WHEN 'ABORTED' THEN 'Query was Canceled'
    WHEN 'FAILED' THEN coalesce(error, 'No error message provided by Redshift') END AS message,
  polled_ts AS final_ts
FROM fin
