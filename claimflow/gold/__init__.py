"""The gold layer: PII-free aggregates for analysts."""
