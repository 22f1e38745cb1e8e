"""Slow, pure-Python reference implementations of every query, sharing no code with the library."""
