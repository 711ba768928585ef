-- Greatest transact_id of the target, compared as text.
SELECT max(transact_id) AS target_watermark FROM conformed_target
