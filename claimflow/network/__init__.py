"""Graph analytics: shared-patient provider networks and patient identity resolution."""
