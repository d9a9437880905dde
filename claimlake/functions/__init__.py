"""Column expressions: lookup keys, silver text, clock parsing and JSON leaves."""
