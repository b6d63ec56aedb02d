"""Column expressions: calendar rules, strict parsing and display formats."""
