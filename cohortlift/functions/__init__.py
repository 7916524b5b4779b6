"""Column expressions: text normalisation, time handling and statistics."""
