"""Structured Streaming jobs over event and ad-log folders that grow as files land."""
