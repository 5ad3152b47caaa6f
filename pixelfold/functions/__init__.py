"""Column expressions over paths, file contents, pixels and vectors."""
