"""Spark pipeline for health insurance claims, from raw files through the bronze, silver and gold layers."""

__version__ = "0.1.0"
