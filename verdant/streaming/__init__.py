"""Structured Streaming jobs: feed ingest, scoring, and the online refit loop."""
