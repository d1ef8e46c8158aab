"""Models trained on silver claims: denials, approvals, volumes and patient risk."""
