"""Warehouse jobs for an electric bus operator, written for Apache Spark."""

__version__ = "0.1.0"
