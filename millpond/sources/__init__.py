"""Table schemas, and batch and streaming readers for stored tables."""
