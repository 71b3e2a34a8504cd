"""Readers and writers at the edges: Parquet tables, vendor payloads, CSV staging, JSON export."""
