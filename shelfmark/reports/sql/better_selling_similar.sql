SELECT target.*
FROM products AS target
WHERE target.asin IN (SELECT similar_asin FROM similar_products WHERE asin = '0412730953')
  AND target.sales_rank < (SELECT sales_rank FROM products WHERE asin = '0412730953')
ORDER BY sales_rank, asin
