"""Report plans: each function reads the base tables from one folder and composes operators."""
