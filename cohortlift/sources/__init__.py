"""Readers with declared schemas, CSV cohort exports and imports, key merges."""
