WITH cells AS (
  SELECT 'staged_products' AS table_name, *
  FROM (SELECT batch_no, asin, title, group_name FROM staged_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_no)))
  UNION ALL SELECT 'staged_similar', *
  FROM (SELECT batch_no, asin, similar_asin FROM staged_similar)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_no)))
  UNION ALL SELECT 'staged_reviews', *
  FROM (SELECT batch_no, COLUMNS(* EXCLUDE (seq, batch_no, received_at))::TEXT FROM staged_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_no)))
  UNION ALL SELECT 'staged_path_nodes', *
  FROM (SELECT batch_no, COLUMNS(* EXCLUDE (seq, batch_no))::TEXT FROM staged_path_nodes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_no)))
), checked AS (
  SELECT *, CASE WHEN cell IS NULL AND column_name NOT IN ('title', 'group_name', 'category_name') THEN 'null'
                 WHEN length(cell) > MAP {'asin': 10, 'similar_asin': 10, 'customer_id': 14, 'group_name': 50,
                                          'category_name': 100, 'title': 500}[column_name] THEN 'too_long' END AS rule
  FROM cells
)
SELECT table_name, batch_no, column_name, rule, count(*) AS row_count
FROM checked
WHERE rule IS NOT NULL
GROUP BY ALL
