"""Structured Streaming jobs with results independent of batching, arrival order and restarts."""
