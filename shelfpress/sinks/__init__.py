"""Sinks: tables overwritten by category, tables upserted by key, category CSV and named files."""
