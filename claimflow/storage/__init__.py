"""Parquet tables on shared storage: writes, merges, catalog registration and scratch space."""
