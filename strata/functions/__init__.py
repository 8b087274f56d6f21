"""Column-level helpers: JSON parsing, labels, predicates and ratios."""
