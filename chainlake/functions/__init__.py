"""Column expressions shared by the chain jobs (all JVM-side, no Python per row)."""
