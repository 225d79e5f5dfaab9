"""Structured Streaming jobs: capped shard reads, restartable sinks, receipt tracking."""
