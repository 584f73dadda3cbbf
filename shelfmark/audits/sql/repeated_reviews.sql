SELECT asin, count(*) AS review_count, count(*) FILTER (copy_no = 1) AS distinct_count, max(copy_no) AS max_copies,
       avg(rating) AS avg_rating, avg(rating) FILTER (copy_no = 1) AS distinct_avg_rating
FROM (SELECT *, row_number() OVER (PARTITION BY asin, review_date, customer_id, rating, votes, helpful) AS copy_no
      FROM reviews)
GROUP BY asin
HAVING max_copies > 1
