"""Incremental landing of source files with Structured Streaming."""
