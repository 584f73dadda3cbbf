SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY sales_rank <= 0, sales_rank, asin) AS category_rank,
       category_name, asin, title, sales_rank
FROM (SELECT DISTINCT asin, category_id FROM category_path_nodes)
JOIN products USING (asin)
JOIN categories USING (category_id)
WHERE sales_rank IS NOT NULL
QUALIFY category_rank <= 10
