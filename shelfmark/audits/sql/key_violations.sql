WITH keys (table_name, asin, key_rest, staged) AS (
  SELECT 'similar_products', asin, similar_asin, false FROM similar_products
  UNION ALL SELECT 'similar_products', asin, similar_asin, true FROM staged_similar
  UNION ALL SELECT 'reviews', asin, review_date || '|' || customer_id || '|' || review_no, false FROM reviews
  UNION ALL SELECT 'reviews', asin, review_date || '|' || customer_id || '|' || review_no, true FROM staged_reviews
  UNION ALL SELECT 'category_paths', asin, path_no::TEXT, false FROM category_paths
  UNION ALL SELECT 'category_paths', asin, path_no::TEXT, true FROM staged_path_nodes GROUP BY batch_no, asin, path_no
  UNION ALL SELECT 'category_path_nodes', asin, path_no || '|' || category_id, false FROM category_path_nodes
  UNION ALL SELECT 'category_path_nodes', asin, path_no || '|' || category_id, true FROM staged_path_nodes
)
SELECT table_name, asin, key_rest,
       count(*) FILTER (NOT staged) AS stored_count, count(*) FILTER (staged) AS staged_count
FROM keys
WHERE asin IS NOT NULL AND key_rest IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
