"""Structured Streaming jobs that follow the chains as raw rows land."""
