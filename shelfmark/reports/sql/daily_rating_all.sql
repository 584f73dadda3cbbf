SELECT DISTINCT asin, review_date,
       count(*) OVER that_day AS review_count, avg(rating) OVER that_day AS avg_rating,
       count(*) OVER so_far AS running_count, avg(rating) OVER so_far AS running_avg_rating
FROM reviews
WINDOW that_day AS (PARTITION BY asin, review_date), so_far AS (PARTITION BY asin ORDER BY review_date)
