"""Pipelines that process bus telemetry and join it to stop arrivals."""
