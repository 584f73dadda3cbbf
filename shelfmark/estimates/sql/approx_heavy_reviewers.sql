SELECT customer_id, count(*) AS review_estimate, (SELECT count(*) FROM reviews) AS total_reviews
FROM reviews
GROUP BY customer_id
HAVING count(*) * 500 > (SELECT count(*) FROM reviews)
