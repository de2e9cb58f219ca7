"""Column expressions for money arithmetic, string parsing, UTC time and tokenization."""
