SELECT review_date, avg(rating) AS avg_rating
FROM reviews
WHERE asin = '0412730953'
GROUP BY ALL
ORDER BY review_date
