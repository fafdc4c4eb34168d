"""Column expressions: IEEE-safe arithmetic, percent scaling and date parsing."""
