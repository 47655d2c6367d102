"""Structured Streaming jobs: incremental imports and continuously maintained reports."""
