"""Relational operators of change-data capture, each a DataFrame transformation."""
