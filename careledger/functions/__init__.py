"""Column expressions shared across jobs to avoid duplicate definitions."""
