SELECT ['group_year', 'group', 'year', 'all'][grouping(group_name, review_year) + 1] AS level,
       group_name, review_year, count(*) AS review_count, count(DISTINCT customer_id) AS reviewer_count,
       count(DISTINCT asin) AS product_count, avg(rating) AS avg_rating,
       count(*) FILTER (rating > 3 AND helpful > 0) AS helpful_positive_count
FROM (SELECT *, year(review_date)::INT AS review_year FROM reviews JOIN products USING (asin))
GROUP BY CUBE (group_name, review_year)
HAVING count(*) > 0
