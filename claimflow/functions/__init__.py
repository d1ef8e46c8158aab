"""Column expressions for strict text parsing, HL7 field access, JSON documents and measures."""
