WITH grouped AS (
  SELECT group_name, review_date, rating FROM reviews JOIN products USING (asin)
), blanks AS (
  SELECT group_name,
         unnest((SELECT generate_series(min(review_date), max(review_date), INTERVAL 1 DAY) FROM grouped))::DATE,
         NULL
  FROM (SELECT DISTINCT group_name FROM grouped)
)
SELECT DISTINCT group_name, review_date,
       count(rating) OVER that_day AS review_count, avg(rating) OVER that_day AS avg_rating,
       avg(rating) OVER (PARTITION BY group_name ORDER BY review_date RANGE INTERVAL 29 DAYS PRECEDING)
         AS moving_avg_rating
FROM (FROM grouped UNION ALL FROM blanks)
WINDOW that_day AS (PARTITION BY group_name, review_date)
