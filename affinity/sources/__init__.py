"""Readers and writers: declared schemas, typed tables and raw CSV line ingestion."""
