"""Structured Streaming jobs over landing folders that receive new files over time."""
