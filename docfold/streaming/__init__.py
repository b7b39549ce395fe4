"""Structured Streaming jobs: changed films, the rejects table, and continuous index sync."""
