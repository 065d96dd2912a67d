"""Reusable DataFrame operators: cleaning, integrity checks, series windows, splits,
seeded permutations and regression models."""
