"""Typed readers and ingest cleaners, one module per source."""
