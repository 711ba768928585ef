-- Rows committed over an hour before the greatest commit time of rows that landed earlier.
WITH m AS (SELECT landed_ts, max(commit_ts) AS mc FROM change_log GROUP BY 1),
w AS (SELECT landed_ts, max(mc) OVER (ORDER BY landed_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS wm FROM m)
SELECT l.*, w.wm AS watermark_ts FROM change_log l JOIN w ON l.landed_ts = w.landed_ts WHERE l.commit_ts < w.wm
