-- include ingest/sql/parsed_dump.sql
SELECT asin, review_date, customer_id, review_no, rating, votes, helpful
FROM review_lines JOIN records USING (file_name, record_no)
