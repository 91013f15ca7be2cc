"""Readers: named tables, text folders, line streams, JDBC tables, and typed ingest."""
