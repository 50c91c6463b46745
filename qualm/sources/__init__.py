"""Where data comes from and goes to: table readers, CSV export ingest, writers."""
