-- Date text parsed when it is a real yyyy-MM-dd date from year 1.
SELECT datevar, p AS parsed, p IS NOT NULL AS valid FROM (
  SELECT datevar, CASE WHEN regexp_full_match(datevar, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(datevar, 1, 4) <> '0000'
                       THEN CAST(try_strptime(datevar, '%Y-%m-%d') AS DATE) END AS p
  FROM (SELECT DISTINCT datevar FROM change_log WHERE datevar IS NOT NULL))
