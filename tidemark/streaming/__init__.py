"""Structured Streaming jobs over landed change and status logs."""
