"""Reports built from shared aggregates, the runnable jobs, and DuckDB statements that
state what jobs return."""
