"""Web-table ingest: crawled pages to country rows, geocoded and loaded into a table."""
