WITH dangling (table_name, column_name, missing_key) AS (
  SELECT 'products', 'group_name', group_name FROM products ANTI JOIN product_groups USING (group_name)
  UNION ALL SELECT 'similar_products', 'asin', asin FROM similar_products ANTI JOIN products USING (asin)
  UNION ALL SELECT 'similar_products', 'similar_asin', similar_asin
            FROM similar_products ANTI JOIN products ON products.asin = similar_asin
  UNION ALL SELECT 'reviews', 'asin', asin FROM reviews ANTI JOIN products USING (asin)
  UNION ALL SELECT 'category_paths', 'asin', asin FROM category_paths ANTI JOIN products USING (asin)
  UNION ALL SELECT 'category_path_nodes', 'category_id', category_id::TEXT
            FROM category_path_nodes ANTI JOIN categories USING (category_id)
  UNION ALL SELECT 'category_path_nodes', 'asin,path_no', asin || '|' || path_no
            FROM category_path_nodes ANTI JOIN category_paths USING (asin, path_no)
)
SELECT *, count(*) AS row_count FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL
