WITH RECURSIVE moves AS (
    SELECT * FROM (
        SELECT customer_id, asin, rating, review_date FROM reviews
        UNION SELECT customer_id, asin, rating, review_date FROM partner_reviews)
    WHERE customer_id IS NOT NULL AND asin IS NOT NULL AND rating IS NOT NULL AND review_date IS NOT NULL),
accounts AS (SELECT customer_id, count(DISTINCT asin) AS reviewed FROM moves GROUP BY ALL),
agreements AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS partner, a.asin
    FROM moves a JOIN moves b ON a.asin = b.asin AND a.rating = b.rating
    WHERE a.customer_id <> b.customer_id AND abs(a.review_date - b.review_date) <= 3),
allies AS (
    SELECT g.customer_id, partner
    FROM agreements g JOIN accounts a ON a.customer_id = g.customer_id JOIN accounts b ON b.customer_id = partner
    GROUP BY g.customer_id, partner, a.reviewed, b.reviewed
    HAVING count(*) >= 5 AND 10 * count(*) >= greatest(a.reviewed, b.reviewed)),
reached AS (
    SELECT * FROM allies
    UNION SELECT r.customer_id, a.partner FROM reached r JOIN allies a ON a.customer_id = r.partner),
members AS (SELECT customer_id, min(partner) AS ring_id, count(*) AS ring_size FROM reached GROUP BY ALL),
pushed AS (
    SELECT ring_id, count(DISTINCT asin) AS product_count, min(sales_rank) FILTER (sales_rank > 0) AS best_sales_rank
    FROM agreements JOIN allies USING (customer_id, partner) JOIN members USING (customer_id)
        LEFT JOIN products USING (asin)
    GROUP BY ALL)
SELECT customer_id, ring_id, ring_size, count(*) AS ally_count, product_count, best_sales_rank
FROM members JOIN allies USING (customer_id) JOIN pushed USING (ring_id)
GROUP BY ALL
