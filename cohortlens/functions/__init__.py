"""Column builders shared by the operators: calendar arithmetic, text tests, keys."""
