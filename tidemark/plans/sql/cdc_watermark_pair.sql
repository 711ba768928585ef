-- Both watermarks, each over its own table.
SELECT (SELECT max(transact_id) FROM change_log) AS source_watermark,
       (SELECT max(transact_id) FROM conformed_target) AS target_watermark
