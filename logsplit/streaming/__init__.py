"""Structured Streaming jobs of the log splitter, with checkpointed progress."""
