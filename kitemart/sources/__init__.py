"""Table readers and writers, HTTP fetching and HTML table extraction."""
