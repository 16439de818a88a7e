"""Column expressions: arithmetic, variable names, CSV text, vectors and cubic curves."""
