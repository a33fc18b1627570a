"""Quayside: ingest a shop's CSV exports into validated, versioned Spark tables and run analytics on them."""
