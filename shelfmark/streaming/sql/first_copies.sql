SELECT asin, review_date, customer_id, review_no, rating, votes, helpful, seq
FROM staged_reviews
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asin, review_date, customer_id, review_no ORDER BY seq) = 1
