"""Layer jobs (ingest, Silver, Gold and the chained run) and the named queries."""
