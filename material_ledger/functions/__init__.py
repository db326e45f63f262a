"""Column expressions for text, labels, compositions and weights."""
