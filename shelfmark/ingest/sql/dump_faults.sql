-- include ingest/sql/parsed_dump.sql
SELECT file_name, record_no, unnest(faults) AS fault, batch_no, asin FROM records
