"""Keelwatch: engine telemetry, alerts and maintenance planning for vessel fleets, on Spark."""

__version__ = "0.1.0"
