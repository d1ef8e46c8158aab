"""Pipelines that load new files through the bronze, silver and gold layers."""
