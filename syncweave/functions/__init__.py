"""Column expressions: JSON record access, typed conversion, request parameters."""
