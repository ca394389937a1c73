"""Analyses of the stored tables that go beyond the standard reports.

Percentages are computed exactly, then rounded half away from zero to two decimal places.
Longitudinal patient analyses first aggregate claims to one row per day or month, so window
partition size is bounded by the date range rather than the number of claims.
"""
