"""Outputs: the result table and the trimmed copies."""
