"""Cleaners for the six source files, and diagnostics for dropped or repaired records."""
