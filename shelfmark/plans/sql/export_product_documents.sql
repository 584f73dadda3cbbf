WITH breadcrumbs AS (
  SELECT asin, path_no, list(struct_pack(category_id, category_name) ORDER BY depth, category_id) AS path
  FROM category_path_nodes LEFT JOIN categories USING (category_id)
  GROUP BY ALL
)
SELECT *,
       coalesce((SELECT list(similar_asin ORDER BY similar_asin) FROM similar_products WHERE asin = p.asin), [])
         AS similar_asins,
       coalesce((SELECT list(path ORDER BY path_no) FROM breadcrumbs WHERE asin = p.asin), []) AS paths
FROM products AS p
