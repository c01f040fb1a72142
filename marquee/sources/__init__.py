"""Readers and writers: film tables, scraped JSON, metadata CSV, table sinks."""
