SELECT *, false AS added FROM categories
UNION ALL
SELECT category_id, nullif(category_name, ''), true
FROM staged_path_nodes ANTI JOIN categories USING (category_id)
WHERE category_id IS NOT NULL AND coalesce(length(category_name), 0) <= 100
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY batch_no, seq DESC) = 1
