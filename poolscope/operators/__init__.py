"""Domain-agnostic DataFrame operators: ordered series, keys, ranking and constraints."""
