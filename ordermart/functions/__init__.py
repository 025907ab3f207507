"""Column expressions for business rules, exact money arithmetic, distances and CSV parsing."""
