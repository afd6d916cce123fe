"""Models trained on viewing history and telemetry."""
