-- include ingest/sql/parsed_dump.sql
SELECT asin, unnest(similar_asins) AS similar_asin FROM records
