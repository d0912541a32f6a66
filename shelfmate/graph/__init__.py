"""Item graph algorithms. Edges have the schema (source, target[, weight]) and nodes have the schema (node)."""
