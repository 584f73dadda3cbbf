SELECT *
FROM (
  SELECT category_id, nullif(category_name, '') AS category_name, bool_or(seq IS NULL) AS is_stored,
         count(seq) AS staged_count, min(batch_no) AS first_batch
  FROM (FROM categories UNION ALL BY NAME FROM staged_path_nodes)
  WHERE category_id IS NOT NULL
  GROUP BY 1, 2)
QUALIFY count(*) OVER (PARTITION BY category_id) > 1
