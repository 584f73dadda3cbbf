SELECT source.asin, source.sales_rank, similar_asin, target.title AS similar_title,
       target.group_name AS similar_group, target.sales_rank AS similar_rank,
       row_number() OVER (PARTITION BY source.asin ORDER BY target.sales_rank, similar_asin) AS position
FROM (SELECT DISTINCT * FROM similar_products) AS link
JOIN products AS source ON source.asin = link.asin
JOIN products AS target ON target.asin = link.similar_asin
WHERE target.sales_rank < source.sales_rank
