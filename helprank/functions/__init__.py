"""Column expressions for value handling, feature encoding, timestamps, and CSV and JSON parsing."""
