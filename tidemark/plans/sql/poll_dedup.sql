-- One row per logged response.
SELECT DISTINCT * FROM statement_events
