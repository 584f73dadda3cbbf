-- include ingest/sql/parsed_dump.sql
SELECT asin, product_id, title, sales_rank, group_name FROM records
