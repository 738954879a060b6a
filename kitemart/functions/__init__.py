"""Column expressions with semantics that no single built-in gives."""
