"""Structured Streaming jobs: file ingest, streaming flattening and live run-log means."""
