"""Parse the lines of a product dump into typed records and catalog rows."""
