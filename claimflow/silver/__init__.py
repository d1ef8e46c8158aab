"""The silver layer: typed, masked and deduplicated claims."""
