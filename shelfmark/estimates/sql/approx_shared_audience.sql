WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY asin) AS size
  FROM (SELECT DISTINCT asin, customer_id FROM reviews)
  QUALIFY size >= 5
)
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS shared_reviewers,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a JOIN members AS b USING (customer_id)
WHERE a.asin < b.asin
GROUP BY a.asin, b.asin, a.size, b.size
HAVING 10 * count(*) >= 6 * (a.size + b.size - count(*))
