"""Column expressions: arithmetic over the 48 half-hour slots and calendar attributes."""
