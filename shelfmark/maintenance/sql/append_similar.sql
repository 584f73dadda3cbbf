SELECT *, false AS added FROM similar_products
UNION
SELECT asin, similar_asin, true
FROM staged_similar ANTI JOIN similar_products USING (asin, similar_asin)
WHERE length(asin) <= 10 AND length(similar_asin) <= 10
  AND asin IN (SELECT asin FROM products UNION SELECT asin FROM staged_products)
