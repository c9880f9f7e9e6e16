"""Weather models, loads and reports composed from the operators."""
