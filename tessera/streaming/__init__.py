"""Structured Streaming jobs: file-backed sources, checkpointed sinks, bounded runs."""
