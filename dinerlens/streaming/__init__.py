"""Structured Streaming jobs: live invocation metrics and refresh on snapshot arrival."""
