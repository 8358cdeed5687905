"""Column-level building blocks: JSON typing, event time and trading rules."""
