-- Responses of statements without a submission record.
WITH ev AS (SELECT DISTINCT * FROM statement_events WHERE statement_id NOT IN (SELECT statement_id FROM sql_statements)),
lat AS (SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1)
SELECT e.statement_id, count(DISTINCT e.event_id) AS n_events, min(e.polled_ts) AS first_polled_ts,
       max(e.polled_ts) AS last_polled_ts, any_value(l.status) AS last_status
FROM ev e JOIN lat l ON l.statement_id = e.statement_id GROUP BY e.statement_id
