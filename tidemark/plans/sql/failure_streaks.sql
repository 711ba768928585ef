-- Longest, current and number of runs of consecutive failed statements per job.
WITH ev AS (SELECT DISTINCT * FROM statement_events),
fin AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY
      (status IN ('FINISHED', 'FAILED', 'ABORTED')) DESC, polled_ts DESC, event_id DESC) AS n FROM ev) WHERE n = 1
),
done AS (SELECT * FROM fin WHERE status IN ('FINISHED', 'FAILED', 'ABORTED')), rows AS (SELECT s.*, d.status AS outcome, d.result_rows AS final_rows FROM sql_statements s LEFT JOIN done d ON d.statement_id = s.statement_id),
p AS (SELECT job_name, outcome = 'FAILED' AS failed,
        row_number() OVER (PARTITION BY job_name ORDER BY submitted_ts, statement_id) AS pos
      FROM rows WHERE outcome IS NOT NULL),
f AS (SELECT job_name, pos, pos - row_number() OVER (PARTITION BY job_name ORDER BY pos) AS island FROM p WHERE failed),
runs AS (SELECT job_name, island, count(*) AS len, max(pos) AS e FROM f GROUP BY 1, 2),
last AS (SELECT job_name, max(pos) AS last FROM p GROUP BY 1),
j AS (SELECT DISTINCT job_name FROM sql_statements)
SELECT j.job_name, coalesce(max(r.len), 0)::BIGINT AS longest_streak,
  coalesce(max(r.len) FILTER (WHERE r.e = l.last), 0)::BIGINT AS current_streak,
  count(r.island)::BIGINT AS n_streaks
FROM j LEFT JOIN runs r ON r.job_name = j.job_name LEFT JOIN last l ON l.job_name = j.job_name
GROUP BY j.job_name
