WITH cells AS (
  SELECT 'product_groups' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM product_groups)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::TEXT FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'similar_products', * FROM (SELECT COLUMNS(*)::TEXT FROM similar_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'reviews', * FROM (SELECT COLUMNS(*)::TEXT FROM reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'categories', * FROM (SELECT COLUMNS(*)::TEXT FROM categories)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'category_paths', * FROM (SELECT COLUMNS(*)::TEXT FROM category_paths)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'category_path_nodes', * FROM (SELECT COLUMNS(*)::TEXT FROM category_path_nodes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'BIGINT': 'bigint', 'DATE': 'date'}[declared.data_type] AS data_type,
       count(cells.table_name) AS row_count, count(cells.table_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell)::INT) FILTER (declared.data_type = 'VARCHAR') AS max_length
FROM information_schema.columns AS declared LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('product_groups', 'products', 'similar_products', 'reviews', 'categories', 'category_paths',
                     'category_path_nodes')
GROUP BY table_name, column_name, declared.data_type
