SELECT asin, review_date, count(*) AS review_count, avg(rating) AS avg_rating FROM (
-- include streaming/sql/first_copies.sql
)
GROUP BY ALL
