-- include ingest/sql/parsed_dump.sql
SELECT group_name, count(*) AS record_count FROM records WHERE group_name IS NOT NULL GROUP BY ALL
