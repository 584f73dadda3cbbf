WITH states AS (
  SELECT *, NULL AS seq FROM products
  UNION ALL
  SELECT asin, product_id, title, sales_rank, group_name, seq FROM staged_products WHERE asin IS NOT NULL
), versions AS (
  SELECT *
  FROM (SELECT *, struct_pack(product_id, title, sales_rank, group_name) AS details FROM states)
  QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY asin ORDER BY seq NULLS FIRST)
)
SELECT asin, row_number() OVER timeline AS version_no, product_id, title, sales_rank, group_name,
       seq AS from_seq, lead(seq) OVER timeline AS to_seq, to_seq IS NULL AS is_current
FROM versions
WINDOW timeline AS (PARTITION BY asin ORDER BY seq NULLS FIRST)
