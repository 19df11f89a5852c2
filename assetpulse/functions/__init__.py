"""Shared column rules: missing-value tokens, number and time parsing, exact rounding."""
