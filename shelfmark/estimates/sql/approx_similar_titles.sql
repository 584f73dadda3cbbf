WITH members AS (
  SELECT asin, len(words) AS size, unnest(words) AS word
  FROM (SELECT asin, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS words FROM products)
  WHERE len(words) >= 3
), pairs AS (
  SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) / (a.size + b.size - count(*)) AS jaccard
  FROM members AS a JOIN members AS b USING (word)
  WHERE a.asin < b.asin
  GROUP BY a.asin, b.asin, a.size, b.size
  HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
)
SELECT *, EXISTS (FROM similar_products WHERE least(asin, similar_asin) = asin_a
                                          AND greatest(asin, similar_asin) = asin_b) AS linked
FROM pairs
