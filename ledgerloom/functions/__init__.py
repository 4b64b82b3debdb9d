"""Column expressions shared by the operators: money, time bounds and field checks."""
