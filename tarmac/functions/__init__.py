"""Column expressions for the data formats used in the airline tables."""
