-- Each distinct change row once.
SELECT DISTINCT * FROM change_log
