"""Column expressions: parsing, ids, dates and scoring formulas."""
