"""Data sources: stored tables, live or recorded feeds, and JSON files."""
