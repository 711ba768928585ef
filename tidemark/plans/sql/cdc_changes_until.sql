-- Changes above the target watermark up to the greatest sequence committed three quarters through the log.
WITH span AS (SELECT epoch_us(min(commit_ts)) AS lo, epoch_us(max(commit_ts)) AS hi FROM change_log),
cut AS (SELECT make_timestamp(lo + (hi - lo) * 3 // 4) AS c FROM span),
u AS (SELECT max(transact_id) AS u FROM change_log, cut WHERE commit_ts <= cut.c),
mark AS (SELECT max(transact_id) AS w FROM conformed_target)
SELECT l.* FROM change_log l, mark, u
WHERE (l.transact_id > mark.w OR (mark.w IS NULL AND l.transact_id IS NOT NULL)) AND l.transact_id <= u.u
