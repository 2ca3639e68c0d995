"""Readers of staged tables and delivered files, and the line parser of staging."""
