WITH keys (table_name, column_name, asin, key) AS (
  SELECT 'product_groups', 'group_name', '', group_name FROM product_groups
  UNION ALL SELECT 'products', 'asin', '', asin FROM products
  UNION ALL SELECT 'products', 'product_id', '', product_id::TEXT FROM products
  UNION ALL SELECT 'categories', 'category_id', '', category_id::TEXT FROM categories
  UNION ALL SELECT 'similar_products', 'asin,similar_asin', asin, asin || '|' || similar_asin FROM similar_products
  UNION ALL SELECT 'category_paths', 'asin,path_no', asin, asin || '|' || path_no FROM category_paths
  UNION ALL SELECT 'category_path_nodes', 'asin,path_no,category_id', asin, asin || '|' || path_no || '|' || category_id
            FROM category_path_nodes
  UNION ALL SELECT 'reviews', 'asin,review_date,customer_id,review_no', asin,
                   asin || '|' || review_date || '|' || customer_id || '|' || review_no FROM reviews
), texts (table_name, column_name, cell, max_length, key) AS (
  SELECT table_name, 'asin', asin, 10, key FROM keys
  UNION ALL SELECT 'product_groups', 'group_name', group_name, 50, group_name FROM product_groups
  UNION ALL SELECT 'products', 'asin', asin, 10, asin FROM products
  UNION ALL SELECT 'products', 'title', title, 500, asin FROM products
  UNION ALL SELECT 'products', 'group_name', group_name, 50, asin FROM products
  UNION ALL SELECT 'categories', 'category_name', category_name, 100, category_id::TEXT FROM categories
  UNION ALL SELECT 'similar_products', 'similar_asin', similar_asin, 10, asin || '|' || similar_asin
            FROM similar_products
  UNION ALL SELECT 'reviews', 'customer_id', customer_id, 14,
                   asin || '|' || review_date || '|' || customer_id || '|' || review_no FROM reviews
), dangling AS (
-- include audits/sql/catalog_orphans.sql
)
-- The not-null rules are left out, so this holds for tables without forbidden nulls.
SELECT table_name, column_name, 'repeated_key' AS rule, key
FROM keys
GROUP BY table_name, column_name, asin, key
HAVING count(key) > 1
UNION ALL SELECT table_name, column_name, 'too_long', key FROM texts WHERE length(cell) > max_length
UNION ALL SELECT table_name, column_name, 'missing_parent', missing_key FROM dangling
