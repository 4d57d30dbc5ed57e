"""Column-level helpers that build expressions over the values of a single row."""
