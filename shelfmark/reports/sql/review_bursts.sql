SELECT asin, review_date, count(*) AS review_count, count(DISTINCT customer_id) AS reviewer_count,
       avg(rating) AS avg_rating, max(prior_count) AS prior_count, max(prior_avg) AS prior_avg_rating
FROM (
  SELECT *, count(*) OVER earlier AS prior_count, avg(rating) OVER earlier AS prior_avg
  FROM reviews
  WINDOW earlier AS (PARTITION BY asin ORDER BY review_date
                     RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
GROUP BY asin, review_date
HAVING count(*) >= 5 AND count(*) > max(prior_count)
