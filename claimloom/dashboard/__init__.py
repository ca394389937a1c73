"""Datasets for the claims dashboard.

The dashboard uses raw source data that is cast to typed columns but not cleaned or deduplicated.
Its metrics therefore differ from those in :mod:`claimloom.reports`, which read the warehouse.
Rates are not rounded, empty sums are 0, and rows with a null grouping key are excluded.
"""
