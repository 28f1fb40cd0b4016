"""Column expressions: money, text normalisation and seeded random draws."""
