WITH links AS (
  SELECT * FROM similar_products WHERE asin <> similar_asin
), routes AS (
  SELECT one.asin, two.similar_asin, count(DISTINCT two.asin) AS route_count
  FROM links AS one JOIN links AS two ON two.asin = one.similar_asin
  WHERE two.similar_asin <> one.asin AND two.similar_asin IN (SELECT asin FROM products WHERE title IS NOT NULL)
  GROUP BY ALL
)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY route_count DESC, similar_asin) AS position,
       similar_asin AS suggested_asin, route_count
FROM routes ANTI JOIN links USING (asin, similar_asin)
QUALIFY position <= 5
