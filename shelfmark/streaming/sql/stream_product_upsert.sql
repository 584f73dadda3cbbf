WITH winners AS (
  SELECT asin, product_id, title, sales_rank, group_name, seq AS last_seq,
         count(*) OVER (PARTITION BY asin) AS change_count
  FROM staged_products
  WHERE length(asin) <= 10 AND coalesce(length(title), 0) <= 500 AND coalesce(length(group_name), 0) <= 50
  QUALIFY seq = max(seq) OVER (PARTITION BY asin)
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL, 0 FROM products ANTI JOIN winners USING (asin)
