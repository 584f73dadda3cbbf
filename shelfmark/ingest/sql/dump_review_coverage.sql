-- include ingest/sql/parsed_dump.sql
SELECT group_name, count(*) AS record_count, sum(total)::BIGINT AS declared_reviews,
       sum(review_count)::BIGINT AS present_reviews, count(*) FILTER (review_count < total) AS short_records,
       present_reviews / nullif(declared_reviews, 0) AS coverage
FROM records
WHERE total IS NOT NULL
GROUP BY group_name
