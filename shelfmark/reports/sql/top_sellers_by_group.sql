SELECT asin, title, group_name, sales_rank,
       row_number() OVER (PARTITION BY group_name ORDER BY sales_rank <= 0, sales_rank, asin) AS group_rank
FROM products
WHERE sales_rank IS NOT NULL
QUALIFY group_rank <= 10
