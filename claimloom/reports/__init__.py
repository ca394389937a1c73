"""Standard warehouse reports.

Each takes a :class:`~claimloom.sources.tables.Tables` bundle of stored tables. All claim statuses
are included unless a report says otherwise, and claims with no match in a joined table are
excluded. Means and percentages are computed exactly, then rounded to two decimal places, half away
from zero.

Facts are pre-aggregated before joining to another large table, so a skewed prescriber, patient or
claim key contributes only one row to the join.
"""
