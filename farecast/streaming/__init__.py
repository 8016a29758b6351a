"""Structured Streaming jobs: social posts, fact files and update batches as streams."""
