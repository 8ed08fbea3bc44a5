"""Operators over per-account transaction sequences."""
