"""Structured Streaming jobs that update the bronze, silver and gold layers as data arrives."""
