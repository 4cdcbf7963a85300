"""Chain-specific jobs built from the shared operators."""
