-- Order-line change rows that cannot be keyed, ordered or classified.
SELECT reason, count(*) AS n_rows, count(DISTINCT order_ref) AS n_orders FROM (
  SELECT order_ref, CASE WHEN order_ref IS NULL OR line_no IS NULL THEN 'null_key_part'
    WHEN change_seq IS NULL THEN 'null_sequence'
    WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op' END AS reason FROM line_changes)
WHERE reason IS NOT NULL GROUP BY reason
