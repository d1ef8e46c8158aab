"""Readers and parsers for the source feeds: claim JSON, FHIR bundles, HL7 and lab CSV."""
