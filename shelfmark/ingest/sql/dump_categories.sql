-- include ingest/sql/parsed_dump.sql
SELECT category_id, category_name
FROM path_nodes JOIN records USING (file_name, record_no)
WHERE category_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY dump_order DESC, path_no DESC, depth DESC) = 1
