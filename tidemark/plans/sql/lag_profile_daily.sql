-- Commit to landing delay per commit day.
WITH r AS (
  SELECT CAST(commit_ts AS DATE) AS commit_date,
         (epoch_us(landed_ts) - epoch_us(commit_ts)) / 1000000.0 AS lag
  FROM change_log WHERE op IS NULL OR op <> ''
)
SELECT commit_date, count(*) AS n_rows, count(*) FILTER (WHERE lag > 3600) AS n_late,
       avg(lag) AS avg_lag_seconds, max(lag)::DOUBLE AS max_lag_seconds
FROM r GROUP BY commit_date
