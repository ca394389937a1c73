"""Models that score claims, shipments and patients."""
