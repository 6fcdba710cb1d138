"""Ingest raw JSON lines, handling malformed records and schema drift without dropping any lines."""
