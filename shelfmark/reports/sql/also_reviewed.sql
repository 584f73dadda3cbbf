WITH audience AS (
  SELECT DISTINCT customer_id FROM reviews WHERE asin = '0412730953'
), counted AS (
  SELECT asin, count(DISTINCT audience.customer_id) AS shared_reviewers,
         count(DISTINCT reviews.customer_id) AS reviewer_count
  FROM reviews LEFT JOIN audience ON audience.customer_id = reviews.customer_id
  WHERE asin <> '0412730953'
  GROUP BY asin
)
SELECT asin, title, shared_reviewers, reviewer_count,
       shared_reviewers / sqrt(reviewer_count * (SELECT count(*) FROM audience)) AS cosine,
       asin IN (SELECT similar_asin FROM similar_products WHERE asin = '0412730953') AS linked
FROM counted LEFT JOIN products USING (asin)
WHERE shared_reviewers > 0
