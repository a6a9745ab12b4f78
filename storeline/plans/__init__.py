"""End-to-end batch jobs: ingest to the landing zone, warehouse load, report export."""
