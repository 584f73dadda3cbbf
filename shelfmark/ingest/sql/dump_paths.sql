-- include ingest/sql/parsed_dump.sql
SELECT asin, path_no, len(nodes)::INT AS node_count FROM path_lines JOIN records USING (file_name, record_no)
