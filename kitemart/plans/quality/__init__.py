"""Checks and clean-up of the raw sources: profiles, key checks, quarantine, dedup."""
