"""Sinks for sorted CSV exports and destinations that publish their outputs atomically."""
