"""Column -> Column scalar functions (parsers, cleaners, labels)."""
