"""Column expressions for times, positions, feed fields and CSV cells."""
