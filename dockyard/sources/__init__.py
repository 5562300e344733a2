"""Readers and writers: landed feed, parquet tables, idempotent loads."""
