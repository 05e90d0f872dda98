"""Column expressions shared by the case jobs."""
