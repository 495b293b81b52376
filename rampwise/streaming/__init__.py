"""Structured Streaming jobs that update stored tables. All resume after a restart with exactly-once semantics."""
