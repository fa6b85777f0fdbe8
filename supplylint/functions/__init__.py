"""Column expressions for parsing and checking raw sheet text."""
