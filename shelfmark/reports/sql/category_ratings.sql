WITH pairs AS (
  SELECT category_name, asin, rating
  FROM reviews JOIN category_path_nodes USING (asin) JOIN categories USING (category_id)
  WHERE rating > 3 AND helpful > 0
)
SELECT category_name, sum(n)::BIGINT AS pair_count, sum(total) / sum(n) AS pooled_avg_rating,
       count(*) AS product_count, avg(total / n) AS product_avg_rating
FROM (SELECT category_name, asin, count(*) AS n, sum(rating) AS total FROM pairs GROUP BY ALL)
GROUP BY ALL
