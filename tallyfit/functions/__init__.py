"""Column expressions and supporting numerical helpers."""
