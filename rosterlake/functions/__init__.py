"""Column expressions for text, timestamps, code mappings, paths and CSV records."""
