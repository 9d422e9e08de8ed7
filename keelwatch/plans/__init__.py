"""Batch jobs that combine sources, operators and sinks to publish a single release."""
