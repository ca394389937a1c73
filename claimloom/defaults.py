"""Default parameters for the data directory queries, fixed to keep results reproducible.

The underlying jobs accept all of these as arguments.
"""

from datetime import date, datetime

LOADED_AT = datetime(2025, 7, 1)
COLD_CHAIN_BRANDS = ("Kelvorra", "Nivaquel", "Brumexta")

# The point in time to which the claims table is rolled back.
AS_OF = datetime(2024, 11, 15)

# Models are trained on data before this date and score the rest.
SCORE_FROM = date(2024, 7, 1)

# For trial exports only. Anyone who knows a feed's secret can test ids against its tokens.
TRIAL_SECRET = "trial-run"
