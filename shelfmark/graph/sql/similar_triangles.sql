WITH edges (asin, neighbour) AS (
  SELECT asin, similar_asin FROM similar_products WHERE asin <> similar_asin
  UNION
  SELECT similar_asin, asin FROM similar_products WHERE asin <> similar_asin
), closed AS (
  SELECT asin, count(*) AS n
  FROM (SELECT asin, a.neighbour AS one, b.neighbour AS other FROM edges AS a JOIN edges AS b USING (asin))
  WHERE one < other AND EXISTS (FROM edges AS e WHERE e.asin = one AND e.neighbour = other)
  GROUP BY asin
)
SELECT asin, degree, coalesce(n, 0) AS triangle_count,
       if(degree = 1, 0, triangle_count / (degree * (degree - 1) / 2)) AS clustering
FROM (SELECT asin, count(*) AS degree FROM edges GROUP BY asin) LEFT JOIN closed USING (asin)
