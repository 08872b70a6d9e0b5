"""Jobs that ingest rows into the database from an export or a load script."""
