SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY weighted_rating DESC, asin) AS group_rank
FROM (
  SELECT asin, title, group_name, count(*) AS review_count, avg(rating) AS avg_rating,
         (sum(rating) + 40)::DOUBLE / (count(*) + 10) AS weighted_rating
  FROM products JOIN reviews USING (asin)
  GROUP BY ALL)
QUALIFY group_rank <= 10
