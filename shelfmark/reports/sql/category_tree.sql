WITH pairs AS (
  SELECT above.category_id AS parent_id, below.category_id AS child_id, count(DISTINCT asin) AS product_count
  FROM category_path_nodes AS above JOIN category_path_nodes AS below USING (asin, path_no)
  WHERE below.depth = above.depth::BIGINT + 1
  GROUP BY ALL
)
SELECT parent_id, child_id,
       (SELECT category_name FROM categories WHERE category_id = parent_id) AS parent_name,
       (SELECT category_name FROM categories WHERE category_id = child_id) AS child_name,
       product_count,
       row_number() OVER (PARTITION BY child_id ORDER BY product_count DESC, parent_id) = 1 AS is_main
FROM pairs
