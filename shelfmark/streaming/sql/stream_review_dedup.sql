SELECT * FROM (
-- include streaming/sql/first_copies.sql
)
WHERE length(asin) <= 10 AND length(customer_id) <= 14
