WITH winners AS (
  SELECT asin, product_id, title, sales_rank, group_name
  FROM staged_products
  WHERE length(asin) <= 10 AND coalesce(length(title), 0) <= 500 AND coalesce(length(group_name), 0) <= 50
  QUALIFY seq = max(seq) OVER (PARTITION BY asin)
)
SELECT *, 'kept' AS action FROM products ANTI JOIN winners USING (asin)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN products USING (asin)
UNION ALL SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM products)
UNION ALL SELECT *, 'updated' FROM (FROM winners EXCEPT FROM products) SEMI JOIN products USING (asin)
