"""Column expressions and ordered window helpers shared across jobs."""
