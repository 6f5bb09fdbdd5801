"""Column expressions shared across the library."""
