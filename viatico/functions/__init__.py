"""Column-level functions: text keys, JSON document access and column shaping."""
