SELECT *, row_number() OVER (ORDER BY link_count DESC, best_source_rank NULLS LAST, asin) AS priority
FROM (
  SELECT similar_asin AS asin, count(*) AS link_count,
         min(source.sales_rank) FILTER (source.sales_rank > 0) AS best_source_rank
  FROM similar_products AS link
  LEFT JOIN products AS source ON source.asin = link.asin
  LEFT JOIN products AS target ON target.asin = link.similar_asin
  WHERE target.product_id IS NULL AND target.title IS NULL AND target.sales_rank IS NULL AND target.group_name IS NULL
  GROUP BY similar_asin)
