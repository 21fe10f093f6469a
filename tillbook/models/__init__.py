"""Models trained on cleaned orders. When a cutoff is given, training uses only earlier data."""
