"""Reports on costs, providers, patients and hospital stays."""
