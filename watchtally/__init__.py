"""Viewing analytics and service telemetry for a video platform, on Apache Spark."""

__version__ = "0.1.0"
