-- Failure messages grouped with quoted names masked.
WITH ev AS (SELECT DISTINCT * FROM statement_events),
fin AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY
      (status IN ('FINISHED', 'FAILED', 'ABORTED')) DESC, polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1
),
done AS (SELECT * FROM fin WHERE status IN ('FINISHED', 'FAILED', 'ABORTED'))
SELECT regexp_replace(error, '"[^"]*"', '"?"', 'g') AS error_class, count(*) AS n_statements,
       min(statement_id) AS example_statement_id
FROM fin WHERE status = 'FAILED' GROUP BY 1
