"""Where jobs write: versioned index tables, NDJSON bulk files, a bulk-sending transport."""
