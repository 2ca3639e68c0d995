"""Stored tables and end-to-end jobs: staging, vault loads, the view, the refresh."""
