"""Table schemas, scans, file round trips and ingest jobs."""
