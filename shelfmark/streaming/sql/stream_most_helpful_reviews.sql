WITH first_copies AS (
-- include streaming/sql/first_copies.sql
)
SELECT label,
       row_number() OVER (
         PARTITION BY asin, label
         ORDER BY helpful DESC, direction * rating::BIGINT, review_no, review_date, customer_id) AS position,
       asin, review_date, customer_id, review_no, rating, votes, helpful
FROM (SELECT *, unnest(['MAIOR', 'MENOR']) AS label, unnest([-1, 1]) AS direction FROM first_copies)
QUALIFY position <= 5
