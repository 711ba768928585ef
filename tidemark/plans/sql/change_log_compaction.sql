-- Newer and unusable rows stay; of the loaded changes each key keeps its newest.
WITH marked AS (
  SELECT l.*, coalesce(Identificator IS NOT NULL AND op IS NOT NULL
    AND transact_id <= (SELECT max(transact_id) FROM conformed_target), false) AS loaded FROM change_log l
), ranked AS (SELECT *, rank() OVER (PARTITION BY Identificator ORDER BY transact_id DESC) AS n FROM marked WHERE loaded)
SELECT * EXCLUDE (loaded) FROM marked WHERE NOT loaded
UNION ALL
SELECT * FROM (SELECT DISTINCT * EXCLUDE (loaded, n) FROM ranked WHERE n = 1)
