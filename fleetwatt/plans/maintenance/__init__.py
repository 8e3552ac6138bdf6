"""Maintenance jobs: assets, work orders, parts, tires, oil, warranties and downtime."""
