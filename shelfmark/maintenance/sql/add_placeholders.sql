SELECT *, false AS added FROM products
UNION ALL
SELECT asin, NULL, NULL, NULL, NULL, true
FROM (SELECT similar_asin AS asin FROM similar_products UNION SELECT similar_asin FROM staged_similar)
ANTI JOIN products USING (asin)
WHERE length(asin) <= 10
