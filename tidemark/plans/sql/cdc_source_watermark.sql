-- Greatest transact_id of the log, compared as text.
SELECT max(transact_id) AS source_watermark FROM change_log
