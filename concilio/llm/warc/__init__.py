"""WARC (ISO 28500) support: read and write records, and derive metadata and plain text from responses."""
