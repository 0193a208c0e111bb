"""Column functions: rule filters, the transform language, date arithmetic."""
