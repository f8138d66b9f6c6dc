"""Structured Streaming jobs: ingesting export files, running counts and live scoring."""
