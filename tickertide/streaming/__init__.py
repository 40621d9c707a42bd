"""Structured Streaming jobs. Each run processes the available data, checkpoints and stops."""
