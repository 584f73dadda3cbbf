WITH sound AS (
  SELECT batch_no, asin, path_no
  FROM staged_path_nodes
  ANTI JOIN category_paths USING (asin, path_no)
  ANTI JOIN category_path_nodes USING (asin, path_no)
  WHERE length(asin) <= 10 AND asin IN (SELECT asin FROM products UNION SELECT asin FROM staged_products)
  GROUP BY ALL
  HAVING count(DISTINCT category_id) = count(*) AND count(depth) = count(*)
)
SELECT *, NULL::INT AS batch_no FROM category_path_nodes
UNION ALL
SELECT asin, path_no, category_id, depth, batch_no
FROM staged_path_nodes
JOIN (SELECT asin, path_no, min(batch_no) AS batch_no FROM sound GROUP BY ALL) USING (asin, path_no, batch_no)
