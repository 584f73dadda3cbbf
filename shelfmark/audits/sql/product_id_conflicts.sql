WITH ids AS (
  SELECT asin, product_id, seq IS NOT NULL AS staged
  FROM (SELECT asin, product_id, seq FROM staged_products UNION ALL SELECT asin, product_id, NULL FROM products)
  WHERE asin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY seq DESC NULLS LAST) = 1
)
SELECT *, count(product_id) OVER (PARTITION BY product_id) AS asin_count FROM ids QUALIFY asin_count > 1
