"""Bronze layer: raw files ingested unchanged, with lineage metadata and two-year retention."""
