"""Readers and writers: Parquet tables, CSV folders, feed streams, models."""
