"""DataFrame-to-DataFrame jobs: ingest, documents, audits, analytics, mining."""
