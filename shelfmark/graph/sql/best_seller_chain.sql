WITH RECURSIVE steps AS (
  SELECT link.asin, min(similar_asin) AS similar_asin, min(target.sales_rank) AS sales_rank
  FROM similar_products AS link
  JOIN products AS source ON source.asin = link.asin
  JOIN products AS target ON target.asin = link.similar_asin
  WHERE target.sales_rank > 0 AND target.sales_rank < source.sales_rank
  GROUP BY link.asin, target.sales_rank
  QUALIFY row_number() OVER (PARTITION BY link.asin ORDER BY target.sales_rank) = 1
), walks (asin, next_asin, final_asin, final_rank, step_count) AS (
  SELECT asin, NULL::TEXT, asin, sales_rank, 0 FROM products WHERE sales_rank > 0
  UNION ALL
  SELECT walks.asin, coalesce(next_asin, similar_asin), similar_asin, sales_rank, step_count + 1
  FROM walks JOIN steps ON steps.asin = final_asin
)
SELECT * FROM walks QUALIFY step_count = max(step_count) OVER (PARTITION BY asin)
