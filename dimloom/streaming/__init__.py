"""Structured Streaming over a landing directory: pick up every new file
exactly once (tracked by the stream checkpoint) and stage or merge each
micro-batch with the batch functions."""
