"""Incremental and live processing of landed files with Structured Streaming."""
