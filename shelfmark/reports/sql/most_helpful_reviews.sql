SELECT * FROM (
-- include reports/sql/most_helpful_reviews_all.sql
)
WHERE asin = '0412730953'
ORDER BY label, position
