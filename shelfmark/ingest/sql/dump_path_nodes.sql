-- include ingest/sql/parsed_dump.sql
SELECT asin, path_no, category_id, depth FROM path_nodes JOIN records USING (file_name, record_no)
