"""Processing of patient data erasure requests."""
