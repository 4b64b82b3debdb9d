"""Warehouse jobs composed from the operators: fact building, loads, checks."""
