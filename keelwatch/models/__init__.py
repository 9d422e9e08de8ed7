"""Models trained on telemetry and alert history."""
