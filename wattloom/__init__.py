"""Batch and streaming Spark jobs for electricity-meter and thermometer telemetry."""

__version__ = "0.1.0"
