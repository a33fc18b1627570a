"""Column expressions: string conversions, CSV quoting, paths and date arithmetic."""
