"""Column expressions shared by the operators: JSON checks, windows, pricing."""
