"""Warehouse constraint validation, run as whole-table jobs instead of row by row."""
