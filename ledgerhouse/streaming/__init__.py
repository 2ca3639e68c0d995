"""Structured Streaming jobs: incremental staging, daily totals, account hub."""
