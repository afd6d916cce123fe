"""Structured Streaming jobs. All process late data and resume from their checkpoints."""
