"""Writers for the report database, the catalog and the key-value serving store."""
