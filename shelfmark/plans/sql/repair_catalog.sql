WITH known AS (
  SELECT asin FROM products UNION SELECT similar_asin FROM similar_products
), stored (table_name, asin, row_key) AS (
  SELECT 'product_groups', NULL, group_name FROM product_groups
  UNION SELECT 'products', asin, asin FROM products
  UNION SELECT 'categories', NULL, category_id::TEXT FROM categories
  UNION SELECT 'similar_products', asin, asin || '|' || similar_asin FROM similar_products
  UNION SELECT 'reviews', asin, asin || '|' || review_date || '|' || customer_id || '|' || review_no FROM reviews
  UNION SELECT 'category_paths', asin, asin || '|' || path_no FROM category_paths
  UNION SELECT 'category_path_nodes', asin, asin || '|' || path_no || '|' || category_id FROM category_path_nodes
), repaired AS (
  SELECT * FROM stored WHERE asin IS NULL OR asin IN (SELECT asin FROM known)
  UNION SELECT 'products', asin, asin FROM known
  UNION SELECT 'product_groups', NULL, group_name FROM products WHERE group_name IS NOT NULL
  UNION SELECT 'categories', NULL, category_id::TEXT FROM category_path_nodes JOIN known USING (asin)
  UNION SELECT 'category_paths', asin, asin || '|' || path_no FROM category_path_nodes JOIN known USING (asin)
), changes AS (
  SELECT *, 'added' AS action FROM (FROM repaired EXCEPT FROM stored)
  UNION ALL SELECT *, 'set_aside' FROM (FROM stored EXCEPT FROM repaired)
)
SELECT table_name, row_key, action,
       (SELECT count(*) FROM repaired WHERE table_name = changes.table_name) AS table_rows
FROM changes
