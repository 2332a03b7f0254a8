"""Column expressions used across the marts."""
