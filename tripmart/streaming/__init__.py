"""Incremental loads and reports over landed trip files with Structured Streaming."""
