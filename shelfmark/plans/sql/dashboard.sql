WITH product AS (
-- include reports/sql/product_lookup.sql
), a AS (
-- include reports/sql/most_helpful_reviews.sql
), b AS (
-- include reports/sql/better_selling_similar.sql
), c AS (
-- include reports/sql/daily_rating.sql
), d AS (
-- include reports/sql/top_sellers_by_group.sql
), e AS (
-- include reports/sql/top_rated_products.sql
), f AS (
-- include reports/sql/top_rated_categories.sql
), g AS (
-- include reports/sql/top_reviewers_by_group.sql
)
SELECT 'product' AS report, NULL::TEXT AS group_name, 1::BIGINT AS position, asin AS item, sales_rank::DOUBLE AS value
FROM product
UNION ALL SELECT 'a_' || lower(label), NULL, position, customer_id, helpful FROM a
UNION ALL SELECT 'b', NULL, row_number() OVER (ORDER BY sales_rank, asin), asin, sales_rank FROM b
UNION ALL SELECT 'c', NULL, row_number() OVER (ORDER BY review_date), review_date::TEXT, avg_rating FROM c
UNION ALL SELECT 'd', group_name, group_rank, asin, sales_rank FROM d
UNION ALL SELECT 'e', NULL, row_number() OVER (ORDER BY avg_rating DESC, asin), asin, avg_rating FROM e
UNION ALL SELECT 'f', NULL, row_number() OVER (ORDER BY avg_rating DESC, category_name NULLS LAST),
                 category_name, avg_rating FROM f
UNION ALL SELECT 'g', group_name, group_rank, customer_id, review_count FROM g
