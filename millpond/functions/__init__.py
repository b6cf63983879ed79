"""Column expressions for partitioning, record formats, registry entries and integer arithmetic."""
