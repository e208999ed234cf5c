"""Column expressions, distributed statistics and the NumPy network used
inside Arrow-batched tasks."""
