"""Structured Streaming jobs: sources, the signal jobs and alert ingestion."""
