"""Read-only data quality audits of the stored catalog and staged rows."""
