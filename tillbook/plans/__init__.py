"""Query plan utilities: lineage truncation, skew-safe windows and joins."""
