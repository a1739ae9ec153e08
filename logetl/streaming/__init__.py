"""Checkpointed Structured Streaming runners for the log jobs."""
