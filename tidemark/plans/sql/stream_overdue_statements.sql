-- Statements without a final response within a minute, once that minute has passed.
WITH e AS (SELECT s.*, event_id, polled_ts, status FROM sql_statements s
           LEFT JOIN statement_events e ON e.statement_id = s.statement_id AND polled_ts <= submitted_ts + INTERVAL 60 SECOND)
SELECT statement_id, job_name, submitted_ts, arg_max(status, ROW(polled_ts, event_id)) AS last_status FROM e
WHERE submitted_ts + INTERVAL 60 SECOND < (SELECT max(polled_ts) FROM statement_events)
GROUP BY 1, 2, 3 HAVING count(*) FILTER (status IN ('FINISHED', 'FAILED', 'ABORTED')) = 0
