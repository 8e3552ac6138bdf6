"""Depot grid energy consumption and costs."""
